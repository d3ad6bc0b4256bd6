-- uses: numbered_products
SELECT
    CASE
        WHEN store_id IS DISTINCT FROM 1 THEN 'other_store'
        WHEN NOT EXISTS (FROM client c WHERE c.client_id = m.client_id) THEN 'no_client'
        WHEN NOT EXISTS (FROM product p WHERE p.product_code = m.product_code) THEN 'no_product'
        WHEN NOT EXISTS (FROM numbered_products p
                         WHERE p.product_code = m.product_code AND is_listed) THEN 'not_listed'
        WHEN NOT EXISTS (FROM product p JOIN category USING (category_id)
                         WHERE p.product_code = m.product_code) THEN 'no_category'
        WHEN NOT EXISTS (FROM return_invoice i WHERE i.txn_id = m.txn_id) THEN 'no_invoice'
        WHEN NOT EXISTS (FROM return_invoice i WHERE i.txn_id = m.txn_id AND i.store_id = 1)
            THEN 'invoice_elsewhere'
        ELSE 'delivered'
    END AS reason,
    count(*) AS line_count,
    count(DISTINCT txn_id) AS txn_count,
    sum(qty_milli)::BIGINT AS qty_milli
FROM movement m
WHERE m.qty_milli < 0
GROUP BY 1
