SELECT product, business_unit,
       product NOT IN (SELECT product FROM product WHERE archived AND product_type = 'S') AS newly_archived,
       (SELECT count(*) FROM product AS p WHERE NOT p.archived AND p.product = flagged.product) AS product_rows,
       (SELECT count(*) FROM list_price WHERE sku = flagged.product) AS list_price_rows,
       (SELECT count(*) FROM quote_price WHERE sku = flagged.product AND NOT is_dummy) AS quote_rows,
       (SELECT count(*) FROM quote_price WHERE sku = flagged.product AND is_dummy) AS dummy_quote_rows
FROM product AS flagged
WHERE NOT archived AND discontinued AND product_type = 'S'
