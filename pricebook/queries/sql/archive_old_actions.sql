SELECT * REPLACE (archived OR (updated_date < TIMESTAMP '2021-03-15 20:00:00') IS TRUE AS archived) FROM product_action
