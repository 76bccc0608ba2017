-- The enclosing statement defines asked, with distinct pairs of sku and day.
SELECT DISTINCT ON (asked.sku, day) asked.sku, day, list_price
FROM asked LEFT JOIN ${price_periods} AS periods ON periods.sku = asked.sku AND day BETWEEN first_day AND last_day
ORDER BY first_day DESC, raw_update_day DESC NULLS LAST, list_price
