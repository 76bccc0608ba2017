SELECT * FROM ${trimmed_prices}
WHERE sku IS NOT NULL AND price_group IS NOT NULL
QUALIFY raw_effective = max(raw_effective) OVER (PARTITION BY sku, price_group)
