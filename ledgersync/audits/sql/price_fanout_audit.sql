WITH lines AS (
    SELECT txn_id, store_id, product_code, count(*) AS line_count FROM sale_line GROUP BY ALL
)
SELECT txn_id, store_id, product_code, line_count, count(*) AS price_count,
       line_count * (count(*) - 1) AS surplus_rows,
       count(DISTINCT unit_price_cents) AS distinct_prices,
       min(unit_price_cents) AS low_price_cents, max(unit_price_cents) AS high_price_cents
FROM lines JOIN sale_price USING (txn_id, store_id, product_code)
GROUP BY txn_id, store_id, product_code, line_count
HAVING count(*) > 1
