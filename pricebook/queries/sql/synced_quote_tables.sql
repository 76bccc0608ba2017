SELECT NULL AS quote_price_id, *, false AS is_dummy FROM ${sync_quotes_incremental}
UNION ALL
SELECT NULL, *, true FROM ${sync_dummy_quote_changes}
