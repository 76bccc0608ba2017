WITH served AS (SELECT * FROM ${trimmed_addresses} WHERE status = 'S' AND st IN ${select_ship_tos}),
     assigned AS (SELECT * FROM ${trimmed_assignments} WHERE quote_number IS NOT NULL)
SELECT assigned.*, st FROM assigned JOIN served ON account = parent WHERE quote_type = 'F'
UNION ALL
SELECT assigned.*, st FROM assigned JOIN served ON account = st WHERE quote_type IN ('E', 'D', 'P')
