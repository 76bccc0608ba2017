WITH everything AS ${open_candidates}, own AS (
    WITH candidates AS (FROM everything WHERE tier = 3), raw_terms AS ${deciding_winners} FROM ${decoded_terms}
), inherited AS (
    WITH candidates AS (FROM everything WHERE tier < 3), raw_terms AS ${deciding_winners} FROM ${decoded_terms}
)
SELECT quote_type, quote_number, sku, st, min_order_quantity, inherited.ppl,
       inherited.discount AS line_discount, inherited.fixed_price AS line_fixed_price,
       own.discount AS sku_discount, own.fixed_price AS sku_fixed_price,
       inherited.raw_effective > own.raw_effective AS line_is_newer
FROM own JOIN inherited USING (quote_type, quote_number, sku, st, min_order_quantity)
