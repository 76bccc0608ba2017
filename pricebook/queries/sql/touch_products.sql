SELECT product, product_type, business_unit, discontinued,
       if(touched, 'System', updated_by) AS updated_by,
       if(touched, TIMESTAMP '2021-06-15 20:00:00', updated_date) AS updated_date
FROM (SELECT *, product IN (SELECT product FROM ${changed_statuses}) AS touched FROM product WHERE NOT archived)
