-- The enclosing statement defines selected_lines, selected_headers and selected_routes.
WITH combinations AS (
    SELECT quote_type, quote_number, quote_status, sku, ppl, st, raw_quantity,
           raw_discount, raw_fixed_price, raw_effective, raw_expiry, raw_update_day, raw_update_clock
    FROM selected_lines
    JOIN selected_headers USING (quote_type, quote_number)
    JOIN selected_routes USING (quote_type, quote_number)
    WHERE raw_quantity % 100 = 0
), expanded AS (
    SELECT combinations.* REPLACE (members.sku AS sku) FROM combinations JOIN ${sku_line_map} AS members USING (ppl)
)
SELECT 1 AS tier, * FROM expanded WHERE ppl IN ${tracked_lines}
UNION ALL
SELECT 2, * FROM expanded WHERE sku IN ${tracked_skus}
UNION ALL
SELECT 3, * REPLACE (NULL AS ppl) FROM combinations WHERE sku IN ${tracked_skus}
