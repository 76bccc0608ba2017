WITH selected_lines AS ${open_quote_lines}, selected_headers AS ${active_headers}
SELECT * FROM ${merged_dummy_quotes}
