SELECT product, business_unit FROM product WHERE NOT archived AND NOT discontinued AND product_type = 'S'
