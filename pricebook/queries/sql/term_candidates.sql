-- The candidates as they would be if no quote had more than one active header or ship-to.
WITH selected_lines AS ${open_quote_lines},
     selected_headers AS (SELECT DISTINCT * FROM ${active_headers}),
     selected_routes AS (SELECT DISTINCT quote_type, quote_number, 0 AS st FROM ${resolve_quote_ship_tos})
SELECT * FROM ${selected_candidates}
