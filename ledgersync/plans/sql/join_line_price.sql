SELECT * FROM sale_line JOIN sale_price USING (txn_id, store_id, product_code)
