SELECT * FROM ${decoded_prices}
WHERE price_group = 20316 AND 121166 BETWEEN raw_update_day AND raw_expiry AND sku IN ${tracked_skus}
