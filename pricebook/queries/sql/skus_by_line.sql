SELECT ppl, list(sku ORDER BY sku) AS skus, count(*) AS sku_count,
       count(*) FILTER (sku IN ${tracked_skus}) AS tracked_sku_count,
       ppl IN ${tracked_lines} AS line_tracked
FROM ${sku_line_map}
GROUP BY ppl
