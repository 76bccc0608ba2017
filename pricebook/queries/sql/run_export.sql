(
    WITH export AS (
        SELECT TIMESTAMP '1970-01-01' AS since, TIMESTAMP '2021-06-09 12:00:00' AS started, false AS at_night
    )
    SELECT 1 AS run_no, feed, since, row_count, price_sum FROM export, ${feed_totals}
) UNION ALL (
    WITH export AS ${evening_export}
    SELECT 2, feed, since, row_count, price_sum FROM export, ${feed_totals}
)
