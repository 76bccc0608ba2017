SELECT sku AS product, sku NOT IN ${sellable_skus} AS discontinued FROM ${tracked_skus}
