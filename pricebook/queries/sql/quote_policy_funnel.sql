WITH candidates AS ${open_candidates}, reached AS (
    SELECT 0 AS stage, quote_type, tier FROM candidates
    UNION ALL SELECT stage, quote_type, tier FROM ${policy_stages}
    UNION ALL SELECT 7, quote_type, tier FROM ${deciding_winners}
)
SELECT quote_type, tier,
       count(*) FILTER (stage = 0) AS candidates,
       count(*) FILTER (stage = 1) AS after_repeats,
       count(*) FILTER (stage = 2) AS after_effective,
       count(*) FILTER (stage = 3) AS after_update_date,
       count(*) FILTER (stage = 4) AS after_update_clock,
       count(*) FILTER (stage = 5) AS after_discount,
       count(*) FILTER (stage = 6) AS after_fixed_price,
       count(*) FILTER (stage = 7) AS resolved
FROM reached
GROUP BY ALL
