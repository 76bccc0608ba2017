WITH kept AS (
    SELECT DISTINCT ON (sku, first_day) * FROM ${price_periods} ORDER BY raw_update_day DESC NULLS LAST, list_price
)
SELECT new.sku, new.first_day AS effective_date, old.list_price AS old_price, new.list_price AS new_price,
       (new.first_day - old.first_day)::INT AS days_since_previous,
       if(old_price > 0, new_price::DOUBLE / old_price::DOUBLE, NULL) AS price_ratio
FROM kept AS new ASOF JOIN kept AS old ON new.sku = old.sku AND new.first_day > old.first_day
WHERE old_price <> new_price
