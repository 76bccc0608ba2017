SELECT sku, effective_date, expiration_date, list_price_id,
       stored.list_price AS stored_price, erp.list_price AS erp_price,
       CASE WHEN stored_price IS NULL THEN 'missing' WHEN erp_price IS NULL THEN 'obsolete' ELSE 'outdated' END
       AS finding
FROM ${unexpired_tracked_prices} AS stored
FULL JOIN ${chosen_list_prices} AS erp USING (sku, effective_date, expiration_date)
WHERE stored_price IS DISTINCT FROM erp_price
