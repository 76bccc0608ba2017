SELECT product AS ppl FROM product WHERE NOT archived AND NOT discontinued AND product_type = 'P'
