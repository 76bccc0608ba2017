WITH members AS ${sku_line_map}, asked AS (
    SELECT DISTINCT sku, first::DATE AS day
    FROM members, generate_series(DATE '2020-06-01', DATE '2021-06-01', INTERVAL 1 MONTH) AS months(first)
), found AS (SELECT * FROM ${prices_on_days} WHERE list_price > 0)
SELECT ppl, later.day AS month_start, count(*) AS sku_count,
       100 * geomean(later.list_price::DOUBLE / base.list_price::DOUBLE) AS price_index
FROM members JOIN found AS base USING (sku) JOIN found AS later USING (sku)
WHERE base.day = DATE '2020-06-01' AND later.day > base.day
GROUP BY ppl, later.day
