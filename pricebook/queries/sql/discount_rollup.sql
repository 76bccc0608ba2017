WITH labelled AS (
    SELECT quotes.*, coalesce(business_unit, '(none)') AS unit
    FROM ${stored_quotes} AS quotes LEFT JOIN product ON product.product = sku AND product_type = 'S' AND NOT archived
)
SELECT level::INT AS total_level,
       if(level IN (0, 1), unit, '(all)') AS business_unit,
       if(level IN (0, 2), labelled.quote_type, '(all)') AS quote_type,
       count(*) AS row_count, count(ppl) AS line_rows, count(DISTINCT st) AS ship_to_count,
       avg(discount)::DOUBLE AS mean_discount, max(discount) AS max_discount
FROM labelled, range(4) AS levels(level)
GROUP BY ALL
