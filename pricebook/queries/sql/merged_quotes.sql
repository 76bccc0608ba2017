-- Upserts the rows of resolved, which the enclosing statement defines.
SELECT * FROM ${stored_quotes} AS stored
ANTI JOIN resolved USING (quote_type, quote_number, sku, st, min_order_quantity)
UNION ALL
SELECT *, 'System', TIMESTAMP '2021-06-15 20:00:00' FROM resolved
