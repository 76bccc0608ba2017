SELECT date_trunc('second', e1_updated_date) AS e1_updated_date, st, sku, quote_type, quote_number,
       discount, fixed_price, min_order_quantity, date_trunc('second', effective_date) AS effective_date,
       date_trunc('second', expiration_date) AS expiration_date, is_dummy
FROM export, quote_price
WHERE updated_date >= since
