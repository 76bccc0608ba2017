SELECT * FROM base_price
