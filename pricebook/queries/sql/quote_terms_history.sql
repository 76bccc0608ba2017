WITH versions AS (
    SELECT *, dense_rank() OVER (ORDER BY quote_type, quote_number, sku, ppl, min_order_quantity) AS term,
           rank() OVER (
               ORDER BY raw_effective DESC, raw_update_day DESC, raw_update_clock DESC, raw_discount, raw_fixed_price,
                        raw_expiry DESC
           ) AS standing
    FROM ${checked_lines}
    WHERE problem IS NULL AND quote_type IN ('F', 'E', 'D', 'P') AND country = 'CN'
), single AS (FROM versions QUALIFY count(*) OVER (PARTITION BY term, standing) = 1)
SELECT quote_type, quote_number, sku, ppl, min_order_quantity, (row_number() OVER in_time)::INT AS version_no,
       e1_updated_date AS known_from, lead(e1_updated_date) OVER in_time AS known_until,
       discount, fixed_price, effective_date, expiration_date
FROM single AS own
WHERE NOT EXISTS (
    FROM single AS rival
    WHERE rival.term = own.term AND rival.standing < own.standing AND rival.e1_updated_date <= own.e1_updated_date
)
WINDOW in_time AS (PARTITION BY term ORDER BY e1_updated_date)
