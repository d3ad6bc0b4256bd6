-- uses: numbered_products
SELECT
    CASE
        WHEN NOT EXISTS (FROM sale_header h WHERE h.txn_id = l.txn_id) THEN 'no_header'
        WHEN NOT EXISTS (FROM sale_header h WHERE h.txn_id = l.txn_id AND h.store_id = 1)
            THEN 'other_store'
        WHEN NOT EXISTS (FROM sale_header h JOIN client USING (client_id)
                         WHERE h.txn_id = l.txn_id AND h.store_id = 1) THEN 'no_client'
        WHEN NOT EXISTS (FROM product p WHERE p.product_code = l.product_code) THEN 'no_product'
        WHEN NOT EXISTS (FROM numbered_products p
                         WHERE p.product_code = l.product_code AND is_listed) THEN 'not_listed'
        WHEN NOT EXISTS (FROM product p JOIN category USING (category_id)
                         WHERE p.product_code = l.product_code) THEN 'no_category'
        WHEN NOT EXISTS (FROM sale_price p WHERE p.txn_id = l.txn_id AND p.store_id = l.store_id
                         AND p.product_code = l.product_code) THEN 'no_price'
        ELSE 'delivered'
    END AS reason,
    count(*) AS line_count,
    count(DISTINCT txn_id) AS txn_count,
    coalesce(sum(qty_milli), 0)::BIGINT AS qty_milli
FROM sale_line l
GROUP BY 1
