SELECT * FROM sale_line
WHERE product_code IN (SELECT product_code FROM product WHERE category_id = 5)
