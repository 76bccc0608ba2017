SELECT sku, action FROM export, product_action WHERE NOT archived AND updated_date >= since
