SELECT * FROM product WHERE NOT (archived AND product IN ${sellable_skus})
UNION ALL
SELECT product, product_type, business_unit, false, 'System', TIMESTAMP '2021-06-15 20:00:00', false
FROM product AS old
WHERE archived AND product IN ${sellable_skus}
  AND NOT EXISTS (
      SELECT 1 FROM product AS live
      WHERE NOT live.archived AND live.product = old.product AND live.product_type = old.product_type
  )
