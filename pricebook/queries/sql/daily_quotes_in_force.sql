SELECT noon::DATE AS calendar_day, quote_type,
       count(*) FILTER (noon BETWEEN effective_date AND expiration_date) AS row_count,
       count(DISTINCT st) FILTER (noon BETWEEN effective_date AND expiration_date) AS ship_to_count
FROM ${active_quotes},
     generate_series(TIMESTAMP '2021-01-01 12:00:00', TIMESTAMP '2021-12-31 12:00:00', INTERVAL 1 DAY) AS days(noon)
GROUP BY ALL
