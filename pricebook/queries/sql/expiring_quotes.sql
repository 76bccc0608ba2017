WITH used AS ${active_quotes}, expiring AS (
    SELECT *, EXISTS (
        SELECT 1 FROM used AS other
        WHERE other.st = used.st AND other.sku = used.sku
          AND used.expiration_date + INTERVAL 1 SECOND BETWEEN other.effective_date AND other.expiration_date
    ) AS covered
    FROM used
    WHERE TIMESTAMP '2021-06-15 20:00:00' BETWEEN effective_date AND expiration_date
      AND expiration_date < TIMESTAMP '2021-07-16'
)
SELECT quote_type, quote_number, st, min(expiration_date) AS first_expiry, count(*) AS expiring_rows,
       count(DISTINCT sku) AS expiring_skus, count(DISTINCT sku) FILTER (NOT covered) AS uncovered_skus
FROM expiring
GROUP BY ALL
