SELECT * EXCLUDE (quote_price_id, is_dummy) FROM quote_price WHERE NOT is_dummy
