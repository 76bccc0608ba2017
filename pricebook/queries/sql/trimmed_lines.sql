SELECT trim(q556qttype, ' ') AS quote_type, q556qtno AS quote_number,
       nullif(trim(q5litm, ' '), '') AS sku, nullif(trim(q5ittp, ' '), '') AS ppl,
       q5qty AS raw_quantity, q5adpe AS raw_discount, q556num1 AS raw_fixed_price,
       q5eftj AS raw_effective, q5efdj AS raw_expiry, q5upmj AS raw_update_day, q5upmt AS raw_update_clock,
       trim(q5ctr, ' ') AS country
FROM quote_line
