-- uses: numbered_products
SELECT * FROM sale_line
WHERE product_code IN (SELECT product_code FROM numbered_products WHERE is_listed)
