SELECT table_name, row_id, sku, expiration_date FROM ${unexpired_prices}
