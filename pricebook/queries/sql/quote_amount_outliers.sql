WITH amounts AS (
    SELECT quote_type, quote_number, sku, 'discount' AS measure, raw_discount AS raw_value FROM ${trimmed_lines}
    UNION ALL
    SELECT quote_type, quote_number, sku, 'fixed_price', raw_fixed_price FROM ${trimmed_lines}
), medians AS (
    SELECT sku, measure, list(raw_value ORDER BY raw_value)[ceil(count(*) / 2)::BIGINT] AS raw_median
    FROM amounts WHERE raw_value > 0 GROUP BY sku, measure HAVING count(*) >= 5
)
SELECT * FROM amounts JOIN medians USING (sku, measure)
WHERE raw_value > 0 AND (raw_value > 5 * raw_median::HUGEINT OR 5 * raw_value::HUGEINT < raw_median)
