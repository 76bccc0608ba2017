SELECT * EXCLUDE (is_dummy) FROM quote_price WHERE NOT is_dummy AND sku NOT IN ${flagged_skus}
