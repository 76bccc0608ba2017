SELECT * RENAME (
    raw_quantity AS q5qty, raw_discount AS q5adpe, raw_fixed_price AS q556num1, raw_effective AS q5eftj,
    raw_expiry AS q5efdj, raw_update_day AS q5upmj, raw_update_clock AS q5upmt
)
FROM ${open_candidates}
