SELECT st,
       count(DISTINCT (quote_type, quote_number)) FILTER (sku IS NOT NULL) AS quote_count,
       count(DISTINCT sku) AS quoted_skus,
       count(DISTINCT sku) FILTER (tracked) AS tracked_skus,
       count(DISTINCT sku) FILTER (NOT sold) AS unsellable_skus,
       tracked_skus / (SELECT nullif(count(*), 0) FROM ${tracked_skus}) AS coverage
FROM ${select_ship_tos}
LEFT JOIN (
    SELECT *, sku IN ${tracked_skus} AS tracked, sku IN ${sellable_skus} AS sold
    FROM ${quotes_in_force} WHERE NOT is_dummy
) USING (st)
GROUP BY st
