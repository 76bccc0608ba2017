WITH resolved AS ${resolved_changes} SELECT * FROM ${merged_quotes}
