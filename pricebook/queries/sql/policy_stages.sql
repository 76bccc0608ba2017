-- The rows of candidates, which the enclosing statement defines, once for each stage that they reach.
WITH singles AS (
    SELECT *, (tier, quote_type, quote_number, sku, st, raw_quantity) AS contest
    FROM (SELECT * FROM candidates GROUP BY ALL HAVING count(*) = 1)
), by_effective AS (
    FROM singles QUALIFY raw_effective = max(raw_effective) OVER (PARTITION BY contest)
), by_day AS (
    FROM by_effective QUALIFY raw_update_day = max(raw_update_day) OVER (PARTITION BY contest)
), by_clock AS (
    FROM by_day QUALIFY raw_update_clock = max(raw_update_clock) OVER (PARTITION BY contest)
), by_discount AS (
    FROM by_clock QUALIFY raw_discount = min(raw_discount) OVER (PARTITION BY contest)
), by_price AS (
    FROM by_discount QUALIFY raw_fixed_price = min(raw_fixed_price) OVER (PARTITION BY contest)
)
SELECT 1 AS stage, * FROM singles
UNION ALL SELECT 2, * FROM by_effective
UNION ALL SELECT 3, * FROM by_day
UNION ALL SELECT 4, * FROM by_clock
UNION ALL SELECT 5, * FROM by_discount
UNION ALL SELECT 6, * FROM by_price
