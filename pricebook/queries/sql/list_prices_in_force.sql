SELECT DISTINCT ON (sku) sku, list_price
FROM list_price
WHERE TIMESTAMP '2021-06-15 20:00:00' BETWEEN effective_date AND expiration_date
ORDER BY effective_date DESC, list_price_id DESC
