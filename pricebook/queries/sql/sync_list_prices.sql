SELECT * FROM ${upsert}
