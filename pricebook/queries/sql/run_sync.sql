WITH synced_products AS ${sync_product_status}, synced_ship_tos AS ${sync_ship_to_status}, written AS (
    WITH product AS (FROM synced_products), ship_to AS (FROM synced_ship_tos)
    SELECT if(is_dummy, 'dummy_quote_price', 'quote_price') AS name, updated_date, fixed_price AS price, discount
    FROM ${synced_quote_tables}
    UNION ALL SELECT 'list_price', updated_date, list_price, 0 FROM ${sync_list_prices}
    UNION ALL SELECT 'product', updated_date, 0, 0 FROM product WHERE NOT archived
    UNION ALL SELECT 'product_discontinued', NULL, 0, 0 FROM product WHERE archived
    UNION ALL SELECT 'ship_to', updated_date, 0, 0 FROM ship_to
)
SELECT table_name, count(name) AS row_count,
       count(*) FILTER (updated_date = TIMESTAMP '2021-06-15 20:00:00') AS stamped_count,
       coalesce(sum(price), 0)::DECIMAL(38, 4) AS price_sum,
       coalesce(sum(discount), 0)::DECIMAL(38, 5) AS discount_sum
FROM unnest([
    'product', 'product_discontinued', 'ship_to', 'list_price', 'quote_price', 'dummy_quote_price'
]) AS names(table_name)
LEFT JOIN written ON name = table_name
GROUP BY table_name
