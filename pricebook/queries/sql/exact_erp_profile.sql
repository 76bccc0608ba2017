-- What the profile estimates, counted exactly. An empty table gives no rows.
WITH cells AS (
    SELECT 'item_branch' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM item_branch)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'base_price', * FROM (SELECT COLUMNS(*)::VARCHAR FROM base_price)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'quote_header', * FROM (SELECT COLUMNS(*)::VARCHAR FROM quote_header)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'quote_customer', * FROM (SELECT COLUMNS(*)::VARCHAR FROM quote_customer)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'quote_line', * FROM (SELECT COLUMNS(*)::VARCHAR FROM quote_line)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'address_book', * FROM (SELECT COLUMNS(*)::VARCHAR FROM address_book)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = if(data_type = 'VARCHAR', '', '0')) AS empty_count,
       count(DISTINCT trim(cell, ' ')) AS approx_distinct
FROM cells JOIN information_schema.columns USING (table_name, column_name)
GROUP BY ALL
