SELECT * REPLACE (date_trunc('second', updated_date) AS updated_date) FROM product
