-- The values whose percentiles are estimated.
SELECT quote_type, year(effective_date)::INT AS effective_year, list(discount ORDER BY discount) AS discounts
FROM ${decoded_lines}
WHERE quote_type IN ('F', 'E', 'D', 'P') AND discount > 0 AND effective_date IS NOT NULL
GROUP BY ALL
