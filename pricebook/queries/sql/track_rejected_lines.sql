WITH seen AS (
    SELECT *,
           CASE WHEN e1_updated_date IS NULL OR e1_updated_date < '2021-03-15 20:00:00' THEN '2021-03-15 20:00:00'
                WHEN e1_updated_date < '2021-06-09 12:00:00' THEN '2021-06-09 12:00:00'
                WHEN e1_updated_date < '2021-06-15 20:00:00' THEN '2021-06-15 20:00:00'
           END::TIMESTAMP AS started
    FROM ${checked_lines}
)
SELECT quote_type, quote_number, sku, ppl, country, raw_quantity AS q5qty, problem, started AS rejected_at,
       (
           SELECT min(sound.started) FROM seen AS sound
           WHERE sound.problem IS NULL AND sound.started > entry.started
             AND sound.quote_type = entry.quote_type AND sound.quote_number = entry.quote_number
             AND sound.sku IS NOT DISTINCT FROM entry.sku AND sound.ppl IS NOT DISTINCT FROM entry.ppl
             AND sound.country IS NOT DISTINCT FROM entry.country
             AND (entry.min_order_quantity IS NULL OR sound.min_order_quantity = entry.min_order_quantity)
       ) AS corrected_at
FROM seen AS entry
WHERE problem IS NOT NULL AND started IS NOT NULL
