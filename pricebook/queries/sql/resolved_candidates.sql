WITH raw_terms AS ${deciding_winners}
SELECT quote_type, quote_number, quote_status, sku, ppl, st, min_order_quantity,
       discount, fixed_price, effective_date, expiration_date, e1_updated_date
FROM ${decoded_terms}
