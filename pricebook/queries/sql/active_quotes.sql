SELECT * FROM quote_price WHERE NOT is_dummy AND quote_status = 'A'
