WITH new_products AS (SELECT * FROM product WHERE NOT archived AND updated_date >= TIMESTAMP '2021-06-09 12:00:00')
SELECT *, 'System' AS updated_by, TIMESTAMP '2021-06-15 20:00:00' AS updated_date
FROM ${resolve_quotes} AS resolved
ANTI JOIN ${stored_quotes} AS stored USING (quote_type, quote_number, sku, st, min_order_quantity)
WHERE st IN (SELECT st FROM ship_to WHERE ship_to.updated_date >= TIMESTAMP '2021-06-09 12:00:00')
   OR sku IN (SELECT product FROM new_products WHERE product_type = 'S')
   OR ppl IN (SELECT product FROM new_products WHERE product_type = 'P')
