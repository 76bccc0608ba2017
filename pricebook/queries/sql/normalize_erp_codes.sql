SELECT nullif(trim(iblitm, ' '), '') AS sku, trim(ibmcu, ' ') AS branch,
       nullif(trim(ibsrp3, ' '), '') AS ppl, trim(ibstkt, ' ') AS stocking_type
FROM item_branch
