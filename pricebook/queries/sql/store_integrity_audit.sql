WITH keys(table_name, key_text) AS (
    SELECT if(archived, 'product_discontinued', 'product'), product || '|' || product_type FROM product
    UNION ALL SELECT 'ship_to', st::VARCHAR FROM ship_to
    UNION ALL SELECT 'list_price', sku || '|' || effective_date || '|' || expiration_date FROM list_price
    UNION ALL SELECT if(is_dummy, 'dummy_quote_price', 'quote_price'),
                     concat_ws('|', quote_type, quote_number, sku, if(is_dummy, NULL, st), min_order_quantity)
              FROM quote_price
), dangling(table_name, finding, key_text) AS (
    SELECT 'quote_price', 'unknown_ship_to', st::VARCHAR FROM ${stored_quotes} AS quotes ANTI JOIN ship_to USING (st)
    UNION ALL
    SELECT 'research_group_link', 'unknown_ship_to', st::VARCHAR
    FROM research_group_link ANTI JOIN ship_to USING (st) WHERE st IS NOT NULL
    UNION ALL
    SELECT 'list_price', 'unknown_product', sku
    FROM list_price WHERE sku NOT IN (SELECT product FROM product WHERE NOT archived)
    UNION ALL
    SELECT 'product', 'also_archived', product || '|' || product_type
    FROM product GROUP BY product, product_type HAVING count(DISTINCT archived) = 2
)
SELECT table_name, 'repeated_key' AS finding, key_text, count(*) AS row_count
FROM keys WHERE key_text IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT *, count(*) FROM dangling GROUP BY ALL
