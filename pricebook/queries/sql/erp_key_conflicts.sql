WITH versions AS (
    SELECT 'quote_header' AS table_name, [quote_type, quote_number::VARCHAR] AS parts, [quote_status, country] AS rest
    FROM ${trimmed_headers}
    UNION ALL
    SELECT 'quote_customer', [quote_type, quote_number::VARCHAR, account::VARCHAR], [] FROM ${trimmed_assignments}
    UNION ALL
    SELECT 'address_book', [st::VARCHAR], [parent::VARCHAR, status] FROM ${trimmed_addresses}
    UNION ALL
    SELECT 'item_branch', [sku, branch], [ppl, stocking_type] FROM ${normalize_erp_codes}
    UNION ALL
    SELECT 'base_price', [sku, price_group::VARCHAR, raw_effective::VARCHAR, raw_expiry::VARCHAR],
           [raw_price::VARCHAR, raw_update_day::VARCHAR]
    FROM ${trimmed_prices}
)
SELECT table_name, array_to_string(parts, '|') AS key_text, count(*) AS row_count, count(DISTINCT rest) AS version_count
FROM versions
WHERE list_count(parts) = len(parts)
GROUP BY table_name, parts
HAVING count(*) > 1
