SELECT txn_id, product_code, trim(product_code, ' ') AS sku FROM sale_line
