-- Decodes the rows of raw_terms, which the enclosing statement defines.
SELECT *,
       CASE WHEN raw_quantity % 100 = 0 THEN raw_quantity // 100 END AS min_order_quantity,
       (nullif(raw_discount, 0)::DECIMAL(19, 0) * 0.00001)::DECIMAL(19, 5) AS discount,
       (nullif(raw_fixed_price, 0)::DECIMAL(19, 0) * 0.0001)::DECIMAL(19, 4) AS fixed_price,
       CASE WHEN raw_effective BETWEEN 1 AND 999999
            THEN make_date(1900 + raw_effective // 1000, 1, 1) + (raw_effective % 1000 - 1)
       END::TIMESTAMP AS effective_date,
       CASE WHEN raw_expiry BETWEEN 1 AND 999999
            THEN make_date(1900 + raw_expiry // 1000, 1, 1) + (raw_expiry % 1000 - 1)
       END + TIME '23:59:59' AS expiration_date,
       CASE WHEN raw_update_day BETWEEN 1 AND 999999
            THEN make_date(1900 + raw_update_day // 1000, 1, 1) + (raw_update_day % 1000 - 1)
       END + CASE
           WHEN regexp_full_match(printf('%06d', raw_update_clock), '([01]\d|2[0-3])[0-5]\d[0-5]\d')
           THEN try_strptime(printf('%06d', raw_update_clock), '%H%M%S')::TIME
       END AS e1_updated_date
FROM raw_terms
