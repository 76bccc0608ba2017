WITH selected_lines AS ${open_quote_lines},
     selected_headers AS ${active_headers},
     selected_routes AS ${resolve_quote_ship_tos}
SELECT * FROM ${selected_candidates}
