WITH export AS ${evening_export} SELECT * FROM ${action_changes}
