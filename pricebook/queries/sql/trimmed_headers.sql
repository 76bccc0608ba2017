SELECT trim(q456qttype, ' ') AS quote_type, q456qtno AS quote_number,
       trim(q456qtstat, ' ') AS quote_status, trim(q4ctr, ' ') AS country
FROM quote_header
