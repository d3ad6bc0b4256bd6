-- uses: ledger_facts
SELECT *,
       sum(day_milli) OVER (shelf RANGE INTERVAL 6 DAY PRECEDING)::BIGINT AS last_7_milli,
       sum(day_milli) OVER (shelf RANGE INTERVAL 27 DAY PRECEDING)::BIGINT AS last_28_milli,
       (col_date - lag(col_date) OVER shelf)::INT AS days_since_previous
FROM (SELECT store_id, sku, col_date, sum(qty_milli)::BIGINT AS day_milli
      FROM ledger_facts GROUP BY ALL)
WINDOW shelf AS (PARTITION BY store_id, sku ORDER BY col_date)
