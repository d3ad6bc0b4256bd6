-- uses: decoded_movements, decoded_headers
WITH returned AS (
    SELECT store_id, order_code, product_code, -sum(qty_milli)::BIGINT AS returned_milli
    FROM decoded_movements SEMI JOIN decoded_headers USING (store_id, order_code)
    WHERE qty_milli < 0 AND product_code IS NOT NULL AND contains(doc, '/')
    GROUP BY ALL
), sold AS (
    SELECT store_id, order_code, product_code, sum(qty_milli)::BIGINT AS milli
    FROM sale_line
    JOIN (SELECT DISTINCT store_id, order_code, txn_id FROM decoded_headers)
    USING (store_id, txn_id)
    WHERE qty_milli > 0
    GROUP BY ALL
)
SELECT returned.*, coalesce(milli, 0) AS sold_milli
FROM returned LEFT JOIN sold USING (store_id, order_code, product_code)
WHERE returned_milli > sold_milli
