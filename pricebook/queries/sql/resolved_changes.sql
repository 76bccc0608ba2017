WITH selected_lines AS ${changed_quote_lines},
     selected_headers AS ${known_headers},
     selected_routes AS ${resolve_quote_ship_tos},
     candidates AS ${selected_candidates}
SELECT * FROM ${resolved_candidates}
