SELECT sku, list_price, effective_date, expiration_date, e1_updated_date FROM ${current_price_rows}
