-- What the reach report estimates, counted exactly.
SELECT members.ppl, count(*) AS row_count, count(DISTINCT st) AS approx_ship_tos,
       count(DISTINCT (st, sku)) AS approx_pairs
FROM ${stored_quotes} JOIN ${sku_line_map} AS members USING (sku)
GROUP BY ALL
