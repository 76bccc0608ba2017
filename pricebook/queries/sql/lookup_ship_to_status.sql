SELECT st, min(status) AS status
FROM ${trimmed_addresses}
WHERE status IS NOT NULL AND st IN (SELECT st FROM ship_to)
GROUP BY st
