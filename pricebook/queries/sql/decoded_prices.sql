SELECT *,
       (raw_price::DECIMAL(19, 0) * 0.0001)::DECIMAL(19, 4) AS list_price,
       CASE WHEN raw_effective BETWEEN 1 AND 999999
            THEN make_date(1900 + raw_effective // 1000, 1, 1) + (raw_effective % 1000 - 1)
       END::TIMESTAMP AS effective_date,
       CASE WHEN raw_expiry BETWEEN 1 AND 999999
            THEN make_date(1900 + raw_expiry // 1000, 1, 1) + (raw_expiry % 1000 - 1)
       END + TIME '23:59:59' AS expiration_date,
       CASE WHEN raw_update_day BETWEEN 1 AND 999999
            THEN make_date(1900 + raw_update_day // 1000, 1, 1) + (raw_update_day % 1000 - 1)
       END::TIMESTAMP AS e1_updated_date
FROM ${trimmed_prices}
