WITH old_rows AS (
    SELECT if(archived, 'product_discontinued', 'product') AS table_name FROM product
    UNION ALL SELECT table_name FROM ${all_prices}
    UNION ALL SELECT if(archived, 'product_action_backup', 'product_action') FROM product_action
), new_rows AS (
    SELECT table_name, price FROM ${unexpired_prices} WHERE sku NOT IN ${flagged_skus}
    UNION ALL SELECT 'product', 0 FROM product WHERE NOT archived AND product NOT IN ${flagged_skus}
    UNION ALL SELECT 'product_discontinued', 0 FROM (
        SELECT DISTINCT product, product_type FROM product WHERE archived OR discontinued AND product_type = 'S'
    )
    UNION ALL SELECT if(archived, 'product_action_backup', 'product_action'), 0 FROM ${archive_old_actions}
)
SELECT name AS table_name,
       (SELECT count(*) FROM old_rows WHERE old_rows.table_name = name) AS rows_before,
       (SELECT count(*) FROM new_rows WHERE new_rows.table_name = name) AS rows_after,
       (SELECT coalesce(sum(price), 0) FROM new_rows WHERE new_rows.table_name = name)::DECIMAL(38, 4) AS price_sum
FROM unnest([
    'product', 'product_discontinued', 'list_price', 'quote_price', 'dummy_quote_price',
    'product_action', 'product_action_backup'
]) AS names(name)
