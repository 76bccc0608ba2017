-- The enclosing statement defines selected_lines and selected_headers.
WITH selected_routes AS (
    SELECT quote_type, quote_number, st
    FROM ${trimmed_assignments} JOIN ${trimmed_addresses} ON account = st
    WHERE quote_type IN ('D', 'P') AND st = 90714 AND status = 'S'
), candidates AS ${selected_candidates}, resolved AS ${resolved_candidates}
SELECT * EXCLUDE (quote_price_id, is_dummy)
FROM quote_price ANTI JOIN resolved USING (quote_type, quote_number, sku, min_order_quantity)
WHERE is_dummy
UNION ALL
SELECT *, 'System', TIMESTAMP '2021-06-15 20:00:00' FROM resolved
