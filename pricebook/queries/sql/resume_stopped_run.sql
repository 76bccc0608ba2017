WITH synced AS (SELECT *, false AS is_dummy FROM ${sync_quotes_incremental})
SELECT * FROM (WITH quote_price AS (FROM synced) FROM ${quote_feed})
