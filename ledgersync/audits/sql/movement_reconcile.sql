WITH lines AS (
    SELECT txn_id, store_id, product_code, sum(qty_milli)::BIGINT AS milli
    FROM sale_line WHERE qty_milli > 0 GROUP BY ALL
), moved AS (
    SELECT txn_id, store_id, product_code, sum(qty_milli)::BIGINT AS milli
    FROM movement WHERE qty_milli > 0 GROUP BY ALL
)
SELECT txn_id, store_id, product_code, coalesce(lines.milli, 0) AS line_milli,
       coalesce(moved.milli, 0) AS movement_milli,
       CASE WHEN moved.milli IS NULL THEN 'line_only'
            WHEN lines.milli IS NULL THEN 'movement_only' ELSE 'differs' END AS status
FROM lines FULL JOIN moved USING (txn_id, store_id, product_code)
WHERE line_milli <> movement_milli
  AND txn_id IS NOT NULL AND store_id IS NOT NULL AND product_code IS NOT NULL
