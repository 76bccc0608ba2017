SELECT sku, price_group, list_price, effective_date, expiration_date, e1_updated_date,
       CASE WHEN sku IS NULL THEN 'no_item'
            WHEN length(sku) > 25 THEN 'long_code'
            WHEN raw_price IS NULL THEN 'no_amount'
            WHEN effective_date IS NULL OR expiration_date IS NULL OR e1_updated_date IS NULL THEN 'bad_date'
            WHEN expiration_date < effective_date THEN 'reversed'
       END AS problem
FROM ${decoded_prices}
