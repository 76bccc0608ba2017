SELECT DISTINCT sku FROM ${normalize_erp_codes} WHERE branch LIKE 'CN%' AND stocking_type <> 'D' AND sku IS NOT NULL
