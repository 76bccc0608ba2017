WITH stamped AS (
    SELECT * EXCLUDE (listed) REPLACE (
        listed OR discontinued AS discontinued,
        if(listed, TIMESTAMP '2021-06-15 20:00:00', updated_date) AS updated_date
    )
    FROM (
        SELECT *,
               NOT archived AND product IN (SELECT product FROM ${classify_discontinued} WHERE discontinued)
               AS listed
        FROM product
    )
)
SELECT * FROM (WITH product AS (FROM stamped) FROM ${product_feed}) WHERE discontinued
