WITH flagged AS (
    SELECT *, false AS archived FROM ${set_discontinued_flags}
    UNION ALL
    SELECT * FROM product WHERE archived
)
SELECT * FROM (WITH product AS (FROM flagged) FROM ${restore_products})
