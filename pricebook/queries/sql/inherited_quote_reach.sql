SELECT quote_number, st, min(distance) AS distance
FROM ${trimmed_assignments} AS assigned
JOIN ${account_paths} AS paths ON ancestor = account
ANTI JOIN ${resolve_quote_ship_tos} AS direct USING (quote_type, quote_number, st)
WHERE quote_type = 'F' AND quote_number IS NOT NULL AND distance > 0
  AND st IN ${select_ship_tos} AND st IN (SELECT st FROM ${trimmed_addresses} WHERE status = 'S')
GROUP BY ALL
