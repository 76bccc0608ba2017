SELECT * EXCLUDE (archived)
         REPLACE (discontinued OR product IN (SELECT product FROM ${changed_statuses}) AS discontinued)
FROM product
WHERE NOT archived
