WITH synced_products AS ${sync_product_status}, synced_ship_tos AS ${sync_ship_to_status}
SELECT * FROM (
    WITH product AS (FROM synced_products),
         ship_to AS (FROM synced_ship_tos),
         synced_prices AS (SELECT NULL AS list_price_id, * FROM ${sync_list_prices}),
         synced_quotes AS ${synced_quote_tables}
    SELECT * FROM (
        WITH list_price AS (FROM synced_prices), quote_price AS (FROM synced_quotes), export AS ${evening_export}
        SELECT * FROM ${export_and_cleanup_totals}
    )
)
