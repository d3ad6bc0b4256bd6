SELECT * FROM sale_header WHERE store_id = 1
