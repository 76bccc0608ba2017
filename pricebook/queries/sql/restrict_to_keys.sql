SELECT * FROM ${normalize_erp_codes} WHERE sku IN ${tracked_skus}
