SELECT quote_type, quote_number, count(*) AS candidate_rows,
       count(DISTINCT st) AS ship_to_count, count(DISTINCT sku) AS sku_count,
       count(*) / sum(count(*)) OVER () AS row_share,
       rank() OVER (ORDER BY count(*) DESC) AS size_rank
FROM ${open_candidates}
GROUP BY quote_type, quote_number
