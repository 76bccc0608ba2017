WITH export AS ${evening_export} SELECT * EXCLUDE (is_dummy) FROM ${quote_changes} WHERE NOT is_dummy
