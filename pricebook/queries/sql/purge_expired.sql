SELECT * EXCLUDE (is_dummy)
FROM quote_price
WHERE NOT is_dummy AND (expiration_date < TIMESTAMP '2021-06-15 20:00:00') IS NOT TRUE
