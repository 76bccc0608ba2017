SELECT * FROM ${classify_discontinued}
EXCEPT
SELECT product, discontinued FROM product WHERE NOT archived
