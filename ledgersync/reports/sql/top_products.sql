-- uses: ledger_facts
WITH months AS (
    SELECT store_id, date_trunc('month', col_date)::DATE AS month, sku,
           sum(amount_cents)::BIGINT AS net_cents, sum(qty_milli)::BIGINT AS qty_milli
    FROM ledger_facts GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, month
                                 ORDER BY net_cents DESC, sku)::INT AS place
    FROM months
)
SELECT later.store_id, later.month, later.place, later.sku, later.net_cents, later.qty_milli,
       earlier.place AS previous_place
FROM ranked later LEFT JOIN ranked earlier
  ON earlier.store_id = later.store_id AND earlier.sku = later.sku
 AND earlier.month + INTERVAL 1 MONTH = later.month
WHERE later.place <= 10
