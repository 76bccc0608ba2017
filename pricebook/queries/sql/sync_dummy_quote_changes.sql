WITH selected_lines AS ${changed_quote_lines}, selected_headers AS ${known_headers}
SELECT * FROM ${merged_dummy_quotes}
