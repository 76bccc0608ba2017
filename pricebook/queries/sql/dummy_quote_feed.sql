WITH export AS ${evening_export} SELECT * EXCLUDE (st, is_dummy) FROM ${quote_changes} WHERE is_dummy
