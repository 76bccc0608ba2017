SELECT quote_type, quote_number, sku, ppl, raw_quantity AS q5qty, raw_discount AS q5adpe, raw_fixed_price AS q556num1
FROM ${open_quote_lines} JOIN ${active_headers} USING (quote_type, quote_number)
