WITH listed AS ${list_prices_in_force}, sizes(quantity) AS (VALUES (1), (10), (100)), priced AS (
    SELECT *, (list_price * 10000)::HUGEINT * ((100 - coalesce(discount, 0)) * 100000)::HUGEINT AS units,
           coalesce(fixed_price, (sign(units) * ((abs(units) + 5000000) // 10000000))::DECIMAL(33, 0) * 0.0001) AS net
    FROM ${quotes_in_force} LEFT JOIN listed USING (sku)
), applying AS (
    SELECT * FROM priced, sizes WHERE min_order_quantity <= quantity AND net >= 0
), own AS (
    SELECT DISTINCT ON (st, sku, quantity) st, sku, quantity, net, quote_price_id
    FROM applying WHERE NOT is_dummy ORDER BY net, quote_price_id
), common AS (
    SELECT DISTINCT ON (sku, quantity) sku, quantity, net, quote_price_id
    FROM applying WHERE is_dummy ORDER BY net, quote_price_id
)
SELECT st, sku, quantity, list_price, coalesce(own.net, common.net, list_price)::DECIMAL(38, 4) AS net_price,
       CASE WHEN own.net IS NOT NULL THEN 'quote' WHEN common.net IS NOT NULL THEN 'default'
            WHEN list_price IS NOT NULL THEN 'list' ELSE 'none' END AS price_source,
       coalesce(own.quote_price_id, common.quote_price_id) AS quote_price_id
FROM (SELECT DISTINCT st, sku, quantity FROM ${stored_quotes}, sizes)
LEFT JOIN listed USING (sku)
LEFT JOIN own USING (st, sku, quantity)
LEFT JOIN common USING (sku, quantity)
