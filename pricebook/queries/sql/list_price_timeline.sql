-- A price can change only at the ends of periods, so the days around those stand for all days.
WITH asked AS (
    SELECT DISTINCT sku, unnest([first_day - 1, first_day, last_day, last_day + 1]) AS day
    FROM ${price_periods} WHERE first_day <= last_day
), compared AS (
    SELECT *, list_price IS DISTINCT FROM lag(list_price) OVER (PARTITION BY sku ORDER BY day) AS changes
    FROM ${prices_on_days}
    QUALIFY day > min(day) OVER (PARTITION BY sku) AND day < max(day) OVER (PARTITION BY sku)
)
SELECT sku, min(day) AS valid_from, max(day) AS valid_to, list_price
FROM (SELECT *, sum(changes::INT) OVER (PARTITION BY sku ORDER BY day) AS run FROM compared)
GROUP BY sku, run, list_price
