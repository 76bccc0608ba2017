SELECT (SELECT count(*) FROM ${tracked_skus}) AS tracked_skus,
       (SELECT count(*) FROM ${tracked_lines}) AS tracked_lines,
       (SELECT count(*) FROM ${flagged_skus}) AS flagged_skus,
       (SELECT count(*) FROM product WHERE archived) AS archived_products,
       (SELECT count(*) FROM ship_to) AS ship_tos,
       (SELECT count(*) FROM ${select_ship_tos}) AS active_ship_tos
