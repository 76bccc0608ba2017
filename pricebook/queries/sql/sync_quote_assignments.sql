WITH changed AS (
    SELECT quote_type, quote_number, st, 'granted' AS change, sku, fixed_price, discount
    FROM ${resolve_quotes} AS resolved ANTI JOIN ${stored_quotes} AS held USING (quote_type, quote_number, st)
    UNION ALL
    SELECT quote_type, quote_number, st, 'revoked', sku, fixed_price, discount
    FROM ${stored_quotes} AS held ANTI JOIN ${resolve_quote_ship_tos} AS reached USING (quote_type, quote_number, st)
)
SELECT quote_type, quote_number, st, change, count(*) AS row_count, count(DISTINCT sku) AS sku_count,
       coalesce(sum(fixed_price), 0)::DECIMAL(38, 4) AS price_sum,
       coalesce(sum(discount), 0)::DECIMAL(38, 5) AS discount_sum
FROM changed
GROUP BY ALL
