SELECT quote_type, quote_number, sku, ppl, country, min_order_quantity, discount, fixed_price,
       effective_date, expiration_date, e1_updated_date, problem
FROM ${checked_lines}
