SELECT sku, count(*) AS approx_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM ${trimmed_lines}
WHERE sku IS NOT NULL
GROUP BY sku
QUALIFY approx_lines >= 0.002 * total_lines
