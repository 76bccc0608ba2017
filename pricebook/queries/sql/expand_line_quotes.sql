SELECT lines.* EXCLUDE (country) REPLACE (members.sku AS sku),
       ppl IN ${tracked_lines} AS line_tracked,
       members.sku IN ${tracked_skus} AS sku_tracked
FROM ${open_quote_lines} AS lines
JOIN ${sku_line_map} AS members USING (ppl)
SEMI JOIN ${active_headers} AS headers USING (quote_type, quote_number)
SEMI JOIN ${resolve_quote_ship_tos} AS routes USING (quote_type, quote_number)
WHERE raw_quantity % 100 = 0 AND (line_tracked OR sku_tracked)
