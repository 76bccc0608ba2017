WITH raw_terms AS ${trimmed_lines} SELECT * FROM ${decoded_terms}
