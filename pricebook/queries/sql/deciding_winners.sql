SELECT DISTINCT ON (quote_type, quote_number, sku, st, raw_quantity) *
FROM ${policy_winners}
ORDER BY tier DESC, raw_expiry DESC NULLS LAST, ppl, quote_status
