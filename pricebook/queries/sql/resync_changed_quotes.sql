WITH changed AS (
    SELECT quote_type, quote_number FROM ${trimmed_lines}
    WHERE raw_update_day > 121160 OR raw_update_day = 121160 AND raw_update_clock >= 120000
)
SELECT * FROM ${stored_quotes} AS stored ANTI JOIN changed USING (quote_type, quote_number)
UNION ALL
SELECT *, 'System', TIMESTAMP '2021-06-15 20:00:00'
FROM ${resolve_quotes} AS resolved SEMI JOIN changed USING (quote_type, quote_number)
