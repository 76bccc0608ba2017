SELECT trim(kc56qttype, ' ') AS quote_type, kc56qtno AS quote_number, kcshan AS account FROM quote_customer
