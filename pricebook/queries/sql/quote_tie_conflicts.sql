WITH candidates AS ${open_candidates}
SELECT tier, quote_type, quote_number, sku, st, raw_quantity // 100 AS min_order_quantity,
       count(*) AS winner_count, count(DISTINCT raw_expiry) AS expiry_count,
       count(DISTINCT ppl) AS line_count, count(DISTINCT quote_status) AS status_count
FROM ${policy_winners}
GROUP BY ALL
HAVING count(*) > 1
