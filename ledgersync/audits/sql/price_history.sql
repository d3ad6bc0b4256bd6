-- uses: decoded_movements
WITH days AS (
    SELECT store_id, product_code, day, price_cents
    FROM decoded_movements
    WHERE qty_milli > 0 AND price_cents > 0 AND day IS NOT NULL AND store_id IS NOT NULL
      AND product_code IS NOT NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY store_id, product_code, day
                               ORDER BY count(*) DESC, price_cents DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_code ORDER BY day)
            - row_number() OVER (PARTITION BY store_id, product_code, price_cents ORDER BY day)
              AS run
    FROM days
)
SELECT store_id, product_code, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY store_id, product_code ORDER BY min(day)) AS valid_to,
       price_cents, count(*) AS selling_days
FROM runs GROUP BY store_id, product_code, price_cents, run
