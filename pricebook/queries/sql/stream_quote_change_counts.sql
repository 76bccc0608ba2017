SELECT date_trunc('hour', e1_updated_date) AS hour_start, quote_type, count(*) AS line_count,
       count(ppl) AS line_level_count, (max(raw_discount)::DECIMAL(19, 0) * 0.00001)::DECIMAL(19, 5) AS max_discount
FROM ${decoded_lines}
WHERE quote_type <> '' AND e1_updated_date IS NOT NULL
GROUP BY ALL
