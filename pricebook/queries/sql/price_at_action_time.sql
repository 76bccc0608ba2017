WITH asked AS (SELECT DISTINCT sku, updated_date::DATE AS day FROM product_action)
SELECT product_action.sku, action, updated_date, list_price
FROM product_action LEFT JOIN ${prices_on_days} AS found ON found.sku = product_action.sku AND day = updated_date::DATE
