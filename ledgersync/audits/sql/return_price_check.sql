-- uses: decoded_movements
WITH usable AS (
    SELECT *, date_key::HUGEINT * 4294967296 + time_s AS moment
    FROM decoded_movements
    WHERE day IS NOT NULL AND time_s IS NOT NULL AND client_id IS NOT NULL
      AND product_code IS NOT NULL AND price_cents IS NOT NULL
), purchases AS (
    SELECT client_id, product_code, moment, date_key AS paid_date_key,
           min(price_cents) AS paid_cents
    FROM usable WHERE qty_milli > 0 GROUP BY ALL
)
SELECT txn_id, client_id, product_code, date_key, price_cents, paid_date_key, paid_cents,
       price_cents - paid_cents AS excess_cents
FROM (FROM usable WHERE qty_milli < 0)
ASOF LEFT JOIN purchases USING (client_id, product_code, moment)
