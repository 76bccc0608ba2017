WITH compared AS (
    SELECT quote_type, quote_number, sku, st, min_order_quantity, a.quote_status AS in_erp, b.quote_status AS in_store,
           concat_ws(',',
               if(a.quote_status IS DISTINCT FROM b.quote_status, 'quote_status', NULL),
               if(a.ppl IS DISTINCT FROM b.ppl, 'ppl', NULL),
               if(a.discount IS DISTINCT FROM b.discount, 'discount', NULL),
               if(a.fixed_price IS DISTINCT FROM b.fixed_price, 'fixed_price', NULL),
               if(a.effective_date IS DISTINCT FROM b.effective_date, 'effective_date', NULL),
               if(a.expiration_date IS DISTINCT FROM b.expiration_date, 'expiration_date', NULL),
               if(a.e1_updated_date IS DISTINCT FROM b.e1_updated_date, 'e1_updated_date', NULL)
           ) AS differing
    FROM ${resolve_quotes} AS a
    FULL JOIN ${stored_quotes} AS b USING (quote_type, quote_number, sku, st, min_order_quantity)
)
SELECT quote_type, quote_number, sku, st, min_order_quantity,
       CASE WHEN in_store IS NULL THEN 'missing' WHEN in_erp IS NULL THEN 'obsolete' ELSE 'outdated' END AS finding,
       if(finding = 'outdated', differing, NULL) AS changed_columns
FROM compared
WHERE differing <> ''
