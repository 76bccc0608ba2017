WITH edits AS (
    SELECT quote_type, quote_number, e1_updated_date AS edited,
           edited - lag(edited) OVER (PARTITION BY quote_type, quote_number ORDER BY edited) AS pause
    FROM ${decoded_lines}
    WHERE quote_type <> '' AND quote_number IS NOT NULL AND e1_updated_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER in_order AS session
    FROM edits
    WINDOW in_order AS (PARTITION BY quote_type, quote_number ORDER BY edited)
)
SELECT quote_type, quote_number, min(edited) AS session_start, max(edited) AS last_edit, count(*) AS line_count
FROM numbered
GROUP BY quote_type, quote_number, session
