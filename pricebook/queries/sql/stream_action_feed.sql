SELECT sku, action FROM product_action WHERE NOT archived AND updated_date >= TIMESTAMP '1970-01-01'
