SELECT table_name, row_id,
       CASE WHEN sku IN ${flagged_skus} THEN 'discontinued'
            WHEN expiration_date < TIMESTAMP '2021-06-15 20:00:00' THEN 'expired' END AS reason,
       sku, st, quote_type, quote_number, min_order_quantity,
       date_trunc('second', effective_date) AS effective_date, date_trunc('second', expiration_date) AS expiration_date
FROM ${all_prices}
WHERE reason IS NOT NULL
