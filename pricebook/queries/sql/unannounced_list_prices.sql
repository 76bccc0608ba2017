SELECT * EXCLUDE (updated_by)
FROM ${unexpired_tracked_prices} AS stored
ANTI JOIN ${product_feed} AS feed ON feed.product = stored.sku AND feed.list_price = stored.list_price
WHERE updated_date >= TIMESTAMP '2021-06-09 12:00:00' AND e1_updated_date::DATE = DATE '2021-06-09'
