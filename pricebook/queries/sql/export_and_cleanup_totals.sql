SELECT 'feed' AS kind, feed AS name, row_count, price_sum FROM ${feed_totals}
UNION ALL SELECT 'table', table_name, rows_after, price_sum FROM ${run_cleanup}
UNION ALL SELECT 'table', 'ship_to', count(*), 0 FROM ship_to
