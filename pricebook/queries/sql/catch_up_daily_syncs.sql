WITH syncs AS (
    SELECT TIMESTAMP '2021-06-09 20:00:00' + to_days(n::INT) AS started,
           if(n = 0, [121160, 120000], [121159 + n, 200000]) AS since,
           [121160 + n, 200000] AS until
    FROM range(7) AS days(n)
), written AS (
    SELECT resolved.*, 'System' AS updated_by, started AS updated_date, started
    FROM syncs, LATERAL (
        WITH selected_lines AS (
            SELECT * FROM ${trimmed_lines}
            WHERE country = 'CN' AND raw_update_day IS NOT NULL AND raw_update_clock IS NOT NULL
              AND [raw_update_day, raw_update_clock] >= since AND [raw_update_day, raw_update_clock] < until
        ),
        selected_headers AS ${known_headers},
        selected_routes AS ${resolve_quote_ship_tos},
        candidates AS ${selected_candidates}
        SELECT * FROM ${resolved_candidates}
    ) AS resolved
)
SELECT * EXCLUDE (started)
FROM (SELECT * FROM written UNION ALL SELECT *, TIMESTAMP '-infinity' FROM ${stored_quotes})
QUALIFY started = max(started) OVER (PARTITION BY quote_type, quote_number, sku, st, min_order_quantity)
