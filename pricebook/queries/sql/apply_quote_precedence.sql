WITH candidates AS ${term_candidates} SELECT * EXCLUDE (quote_status, st) FROM ${deciding_winners}
