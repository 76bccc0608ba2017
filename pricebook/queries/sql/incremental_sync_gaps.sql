SELECT quote_type, quote_number, sku, st, min_order_quantity,
       if(f.quote_status IS NULL, 'not_in_full', 'other_terms') AS finding, i.quote_status,
       i.discount AS incremental_discount, i.fixed_price AS incremental_fixed_price,
       f.discount AS full_discount, f.fixed_price AS full_fixed_price
FROM ${resolved_changes} AS i
LEFT JOIN ${resolve_quotes} AS f USING (quote_type, quote_number, sku, st, min_order_quantity)
WHERE f.quote_status IS NULL
   OR (i.discount, i.fixed_price, i.effective_date, i.expiration_date)
      IS DISTINCT FROM (f.discount, f.fixed_price, f.effective_date, f.expiration_date)
