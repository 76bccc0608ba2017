SELECT st, coalesce(erp.status, ship_to.status) AS status, updated_by,
       if(erp.status IS NULL, updated_date, TIMESTAMP '2021-06-15 20:00:00') AS updated_date
FROM ship_to LEFT JOIN ${lookup_ship_to_status} AS erp USING (st)
