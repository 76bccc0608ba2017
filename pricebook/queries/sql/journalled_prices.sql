-- The journal of a full sync, without the ids of the written rows.
WITH no_quotes AS (FROM quote_price LIMIT 0), synced AS (
    WITH quote_price AS (FROM no_quotes)
    SELECT *, false AS is_dummy FROM ${sync_quotes_full} UNION ALL SELECT *, true FROM ${sync_dummy_quotes}
)
SELECT if(is_dummy, 'dummy_quote_price', 'quote_price') AS table_name, held.quote_price_id AS kept_id,
       CASE WHEN kept_id IS NULL THEN 'inserted'
            WHEN (fresh.quote_status, fresh.ppl, fresh.st, fresh.discount, fresh.fixed_price, fresh.effective_date,
                  fresh.expiration_date, fresh.e1_updated_date) IS NOT DISTINCT FROM
                 (held.quote_status, held.ppl, held.st, held.discount, held.fixed_price, held.effective_date,
                  held.expiration_date, held.e1_updated_date) THEN 'unchanged'
            ELSE 'updated' END AS change,
       sku, fresh.st, quote_type, quote_number, min_order_quantity, fresh.effective_date, fresh.expiration_date,
       fresh.fixed_price AS new_price, fresh.discount AS new_discount,
       held.fixed_price AS old_price, held.discount AS old_discount
FROM (SELECT *, if(is_dummy, 0, st) AS holder FROM synced) AS fresh
LEFT JOIN (
    SELECT DISTINCT ON (is_dummy, quote_type, quote_number, sku, min_order_quantity, holder)
           *, if(is_dummy, 0, st) AS holder
    FROM quote_price ORDER BY quote_price_id
) AS held USING (is_dummy, quote_type, quote_number, sku, min_order_quantity, holder)
UNION ALL BY NAME
SELECT 'list_price' AS table_name, held.list_price_id AS kept_id,
       CASE WHEN kept_id IS NULL THEN 'inserted'
            WHEN fresh.list_price = held.list_price
                 AND fresh.e1_updated_date IS NOT DISTINCT FROM held.e1_updated_date THEN 'unchanged'
            ELSE 'updated' END AS change,
       sku, effective_date, expiration_date, fresh.list_price AS new_price, held.list_price AS old_price
FROM ${chosen_list_prices} AS fresh
LEFT JOIN (
    SELECT DISTINCT ON (sku, effective_date, expiration_date) * FROM list_price ORDER BY list_price_id
) AS held USING (sku, effective_date, expiration_date)
