SELECT * FROM quote_price
WHERE quote_status = 'A' AND TIMESTAMP '2021-06-15 20:00:00' BETWEEN effective_date AND expiration_date
