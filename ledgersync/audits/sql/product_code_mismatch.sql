WITH used AS (
    SELECT 'sale_line' AS source, product_code FROM sale_line
    UNION ALL SELECT 'sale_price', product_code FROM sale_price
    UNION ALL SELECT 'movement', product_code FROM movement
), missing AS (
    SELECT source, product_code, count(*) AS row_count
    FROM used ANTI JOIN product USING (product_code)
    WHERE product_code IS NOT NULL
    GROUP BY ALL
)
SELECT source, m.product_code, row_count, count(DISTINCT p.product_code) AS candidate_count,
       if(candidate_count = 1, min(p.product_code), NULL) AS suggested_code
FROM missing m
LEFT JOIN product p ON ltrim(trim(p.product_code, ' '), '0') = ltrim(trim(m.product_code, ' '), '0')
GROUP BY 1, 2, 3
