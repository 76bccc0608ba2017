SELECT DISTINCT sku, ppl
FROM ${normalize_erp_codes}
WHERE branch LIKE 'CN%' AND stocking_type <> 'D' AND sku IS NOT NULL AND ppl IS NOT NULL
