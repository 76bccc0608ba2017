SELECT feed, row_count, coalesce(total, 0)::DECIMAL(38, 4) AS price_sum
FROM (
    SELECT 'product' AS feed, count(*) AS row_count, sum(list_price) AS total FROM ${product_changes}
    UNION ALL SELECT 'product_action', count(*), 0 FROM ${action_changes}
    UNION ALL SELECT 'product_quote', count(*), sum(fixed_price) FROM ${quote_changes} WHERE NOT is_dummy
    UNION ALL SELECT 'product_dummy_quote', count(*), sum(fixed_price) FROM ${quote_changes} WHERE is_dummy
    UNION ALL SELECT 'research_group_st_mapping', count(*), 0 FROM ${research_group_changes}
)
