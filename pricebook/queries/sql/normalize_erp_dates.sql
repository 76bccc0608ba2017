SELECT quote_type, quote_number, raw_effective, raw_expiry, raw_update_day, raw_update_clock,
       effective_date, expiration_date, e1_updated_date
FROM ${decoded_lines}
