SELECT product_code, * EXCLUDE (product_code) FROM sale_line JOIN product USING (product_code)
