WITH candidates AS ${open_candidates} SELECT * FROM ${resolved_candidates}
