SELECT nullif(trim(bplitm, ' '), '') AS sku, bpcgid AS price_group, bpuprc AS raw_price,
       bpeftj AS raw_effective, bpexdj AS raw_expiry, bpupmj AS raw_update_day
FROM base_price
