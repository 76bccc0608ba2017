SELECT * FROM ship_to
UNION ALL
SELECT DISTINCT st, 'S', 'System', TIMESTAMP '2021-06-15 20:00:00'
FROM ${trimmed_addresses}
WHERE status = 'S' AND st IS NOT NULL AND st NOT IN (SELECT st FROM ship_to)
