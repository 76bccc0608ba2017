SELECT * FROM list_price
WHERE sku IN ${tracked_skus} AND (expiration_date < TIMESTAMP '2021-06-15 20:00:00') IS NOT TRUE
