SELECT * FROM ${known_headers} WHERE quote_status = 'A'
