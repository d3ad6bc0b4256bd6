-- uses: ledger_facts
WITH weighed AS (
    SELECT *, abs(sum(amount_cents) OVER (PARTITION BY feed, store_id, txn_id, sku)) AS weight
    FROM ledger_facts
)
SELECT feed, store_id, txn_id, min(col_date) AS order_date,
       first(client_id ORDER BY col_date, client_id) AS client_id, count(*) AS line_count,
       count(DISTINCT sku) AS sku_count, count(DISTINCT category_id) AS category_count,
       sum(qty_milli)::BIGINT AS qty_milli, sum(amount_cents)::BIGINT AS amount_cents,
       first(sku ORDER BY weight DESC, sku) AS top_sku
FROM weighed GROUP BY 1, 2, 3
