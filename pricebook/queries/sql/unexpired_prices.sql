SELECT * FROM ${all_prices} WHERE (expiration_date < TIMESTAMP '2021-06-15 20:00:00') IS NOT TRUE
