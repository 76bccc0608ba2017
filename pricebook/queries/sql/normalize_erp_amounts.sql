SELECT * REPLACE (
    if(raw_discount = 0, 0, discount)::DECIMAL(19, 5) AS discount,
    if(raw_fixed_price = 0, 0, fixed_price)::DECIMAL(19, 4) AS fixed_price
)
FROM ${null_sentinels}
