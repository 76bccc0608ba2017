SELECT quote_price_id, st, sku, fixed_price, list_price, fixed_price::DECIMAL(38, 4) - list_price AS excess
FROM ${quotes_in_force} JOIN ${list_prices_in_force} USING (sku)
WHERE fixed_price > list_price
