SELECT quote_type, quote_number, sku, st, min_order_quantity,
       if(a.quote_status IS NULL, 'lost', 'other_terms') AS finding,
       i.discount AS intended_discount, i.fixed_price AS intended_fixed_price,
       a.discount AS actual_discount, a.fixed_price AS actual_fixed_price
FROM (WITH candidates AS (SELECT DISTINCT * FROM ${open_candidates}) FROM ${resolved_candidates}) AS i
LEFT JOIN ${resolve_quotes} AS a USING (quote_type, quote_number, sku, st, min_order_quantity)
WHERE a.quote_status IS NULL OR (i.discount, i.fixed_price) IS DISTINCT FROM (a.discount, a.fixed_price)
