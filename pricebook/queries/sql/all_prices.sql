SELECT 'list_price' AS table_name, list_price_id AS row_id, sku, effective_date, expiration_date, list_price AS price
FROM list_price
UNION ALL BY NAME
SELECT if(is_dummy, 'dummy_quote_price', 'quote_price') AS table_name, quote_price_id AS row_id, sku, st,
       quote_type, quote_number, min_order_quantity, effective_date, expiration_date, fixed_price AS price
FROM quote_price
