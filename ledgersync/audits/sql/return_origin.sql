-- uses: decoded_movements, decoded_headers
WITH sales AS (
    SELECT *, count(*) OVER (PARTITION BY store_id, order_code) AS matches
    FROM decoded_headers
    QUALIFY row_number() OVER (PARTITION BY store_id, order_code
                               ORDER BY date_key NULLS LAST, txn_id NULLS LAST) = 1
)
SELECT m.txn_id, store_id, product_code, qty_milli, order_code,
       coalesce(matches, 0) AS match_count, s.txn_id AS sale_txn_id, s.date_key AS sale_date_key,
       (m.day - s.day)::INT AS days_to_return
FROM decoded_movements m LEFT JOIN sales s USING (store_id, order_code)
WHERE qty_milli < 0
