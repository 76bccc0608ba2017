SELECT quote_type, quote_number, raw_quantity, raw_discount, raw_fixed_price, min_order_quantity, discount, fixed_price
FROM ${decoded_lines}
