SELECT quote_price_id, (row_number() OVER ladder)::INT AS rung, min_order_quantity AS from_quantity,
       lead(min_order_quantity) OVER ladder - 1 AS to_quantity,
       coalesce(discount < lag(discount) OVER ladder OR fixed_price > lag(fixed_price) OVER ladder, false) AS inverted
FROM quote_price
WINDOW ladder AS (PARTITION BY is_dummy, quote_type, quote_number, sku, st ORDER BY min_order_quantity)
QUALIFY rung > 1 OR to_quantity IS NOT NULL
