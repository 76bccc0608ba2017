SELECT DISTINCT ON (sku, effective_date, expiration_date)
       sku, list_price, effective_date, expiration_date, e1_updated_date
FROM ${current_price_rows}
WHERE list_price IS NOT NULL
ORDER BY raw_update_day DESC, list_price
