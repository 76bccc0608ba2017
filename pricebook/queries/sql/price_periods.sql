SELECT sku, list_price, effective_date::DATE AS first_day, expiration_date::DATE AS last_day, raw_update_day
FROM ${decoded_prices}
WHERE price_group = 20316 AND sku IS NOT NULL AND list_price IS NOT NULL AND effective_date IS NOT NULL
