SELECT * EXCLUDE (country) FROM ${trimmed_headers} WHERE country = 'CN' AND quote_status IS NOT NULL
