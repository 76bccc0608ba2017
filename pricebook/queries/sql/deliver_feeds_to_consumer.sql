WITH synced_products AS ${sync_product_status}, synced_ship_tos AS ${sync_ship_to_status}, synced_quotes AS (
    WITH product AS (FROM synced_products), ship_to AS (FROM synced_ship_tos) FROM ${synced_quote_tables}
), delivered AS (
    (WITH export AS (SELECT TIMESTAMP '1970-01-01' AS since) SELECT 1 AS delivery, * FROM ${quote_changes})
    UNION ALL
    (WITH export AS ${evening_export}, quote_price AS (FROM synced_quotes) SELECT 2, * FROM ${quote_changes})
), deleted AS (
    WITH product AS (FROM synced_products)
    SELECT is_dummy, quote_type, quote_number, sku, min_order_quantity, if(is_dummy, 0, st) AS holder
    FROM synced_quotes
    WHERE sku IN ${flagged_skus} OR expiration_date < TIMESTAMP '2021-06-15 20:00:00'
)
SELECT if(is_dummy, 'product_dummy_quote', 'product_quote') AS feed, * EXCLUDE (is_dummy, holder)
FROM (SELECT *, if(is_dummy, 0, st) AS holder FROM (SELECT * REPLACE (if(is_dummy, NULL, st) AS st) FROM delivered))
ANTI JOIN deleted USING (is_dummy, quote_type, quote_number, sku, min_order_quantity, holder)
QUALIFY delivery = max(delivery) OVER (PARTITION BY is_dummy, quote_type, quote_number, sku, min_order_quantity, holder)
