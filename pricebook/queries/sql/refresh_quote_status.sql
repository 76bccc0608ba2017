SELECT quote_price_id, quote_type, quote_number, quote_price.quote_status AS old_status,
       min(erp.quote_status) AS new_status
FROM quote_price JOIN ${known_headers} AS erp USING (quote_type, quote_number)
GROUP BY ALL
HAVING old_status <> new_status
