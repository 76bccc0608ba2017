SELECT *,
       CASE WHEN coalesce(quote_type, '') = '' OR quote_number IS NULL THEN 'no_quote'
            WHEN coalesce(sku, ppl) IS NULL THEN 'no_item'
            WHEN length(sku) > 25 OR length(ppl) > 3 THEN 'long_code'
            WHEN min_order_quantity IS NULL THEN 'bad_quantity'
            WHEN raw_discount IS NULL OR raw_fixed_price IS NULL THEN 'no_amount'
            WHEN effective_date IS NULL OR expiration_date IS NULL OR e1_updated_date IS NULL THEN 'bad_date'
       END AS problem
FROM ${decoded_lines}
