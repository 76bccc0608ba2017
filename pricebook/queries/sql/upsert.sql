WITH chosen AS ${chosen_list_prices}
SELECT * EXCLUDE (list_price_id) FROM list_price ANTI JOIN chosen USING (sku, effective_date, expiration_date)
UNION ALL
SELECT *, 'System', TIMESTAMP '2021-06-15 20:00:00' FROM chosen
