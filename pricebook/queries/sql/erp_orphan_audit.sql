WITH uses AS (
    SELECT 'line' AS source, nullif(quote_type, '') || ':' || quote_number AS key_text FROM ${trimmed_lines}
    UNION ALL SELECT 'header', nullif(quote_type, '') || ':' || quote_number FROM ${trimmed_headers}
    UNION ALL SELECT 'assignment', nullif(quote_type, '') || ':' || quote_number FROM ${trimmed_assignments}
    UNION ALL SELECT 'assigned account', kcshan::VARCHAR FROM quote_customer
    UNION ALL SELECT 'parent', aban81::VARCHAR FROM address_book
    UNION ALL SELECT 'account', aban8::VARCHAR FROM address_book
    UNION ALL SELECT 'quoted sku', sku FROM ${trimmed_lines}
    UNION ALL SELECT 'priced sku', sku FROM ${trimmed_prices}
    UNION ALL SELECT 'sku', sku FROM ${normalize_erp_codes}
    UNION ALL SELECT 'quoted ppl', ppl FROM ${trimmed_lines}
    UNION ALL SELECT 'ppl', ppl FROM ${normalize_erp_codes}
), checks(check_name, source, lacking) AS (
    VALUES ('line_without_header', 'line', 'header'),
           ('header_without_line', 'header', 'line'),
           ('header_without_account', 'header', 'assignment'),
           ('unknown_account', 'assigned account', 'account'),
           ('unknown_parent', 'parent', 'account'),
           ('unknown_quoted_sku', 'quoted sku', 'sku'),
           ('unknown_priced_sku', 'priced sku', 'sku'),
           ('unknown_line', 'quoted ppl', 'ppl')
)
SELECT check_name, key_text, count(*) AS row_count
FROM checks JOIN uses USING (source)
WHERE key_text IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM uses AS other WHERE other.source = lacking AND other.key_text = uses.key_text)
GROUP BY ALL
