SELECT * FROM ${trimmed_lines}
WHERE quote_type IN ('F', 'E', 'D', 'P') AND country = 'CN'
  AND (raw_update_day > 121160 OR raw_update_day = 121160 AND raw_update_clock >= 120000)
