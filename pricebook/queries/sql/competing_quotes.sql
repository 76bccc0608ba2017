WITH used AS (SELECT * FROM ${active_quotes} WHERE effective_date <= expiration_date)
SELECT a.quote_price_id, st, sku, min_order_quantity, count(*) AS rival_count
FROM used AS a JOIN used AS b USING (st, sku, min_order_quantity)
WHERE a.quote_price_id <> b.quote_price_id
  AND a.effective_date <= b.expiration_date AND b.effective_date <= a.expiration_date
GROUP BY ALL
