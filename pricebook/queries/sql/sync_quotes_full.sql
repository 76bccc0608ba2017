WITH resolved AS ${resolve_quotes} SELECT * FROM ${merged_quotes}
