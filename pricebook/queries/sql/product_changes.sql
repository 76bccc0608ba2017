-- The enclosing statement defines the one row of export, with since, started and at_night.
WITH priced AS (
    SELECT product, list_price.list_price, discontinued, business_unit,
           product.updated_date, e1_updated_date, effective_date, export.*
    FROM export, product LEFT JOIN list_price ON sku = product.product
    WHERE NOT archived
)
SELECT product, if(discontinued, NULL, list_price) AS list_price, discontinued, business_unit
FROM priced WHERE updated_date >= since
UNION
SELECT product, list_price, discontinued, business_unit FROM priced WHERE NOT discontinued AND e1_updated_date >= since
UNION
SELECT product, list_price, discontinued, business_unit
FROM priced WHERE at_night AND effective_date::DATE = started::DATE + 1
