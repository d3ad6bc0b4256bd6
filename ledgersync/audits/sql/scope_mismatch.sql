-- uses: numbered_products
WITH codes AS (
    SELECT product_code, is_listed, count(*) FILTER (category_id = 5) > 0 AS in_category
    FROM numbered_products WHERE product_code IS NOT NULL GROUP BY ALL
)
SELECT if(is_listed, 'listed_only', 'category_only') AS status, c.product_code,
       count(l.store_id) AS line_count, coalesce(sum(qty_milli), 0)::BIGINT AS qty_milli
FROM codes c LEFT JOIN sale_line l ON l.product_code = c.product_code AND l.store_id = 1
WHERE is_listed <> in_category
GROUP BY 1, 2
UNION ALL
SELECT 'unknown_number', product_no::VARCHAR, 0, 0
FROM listed_product ANTI JOIN numbered_products ON product_number = product_no
