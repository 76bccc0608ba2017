SELECT product AS sku FROM product WHERE NOT archived AND discontinued AND product_type = 'S'
