-- uses: ledger_facts
WITH days AS (
    SELECT store_id, col_date,
           sum(if(feed = 'sales', amount_cents, 0))::BIGINT AS sales_cents,
           sum(if(feed = 'returns', amount_cents, 0))::BIGINT AS returns_cents,
           sales_cents + returns_cents AS net_cents,
           count(DISTINCT txn_id) FILTER (feed = 'sales') AS order_count,
           count(DISTINCT client_id) FILTER (feed = 'sales') AS client_count
    FROM ledger_facts GROUP BY 1, 2
)
SELECT *, sum(net_cents) OVER (PARTITION BY store_id, date_trunc('month', col_date)
                               ORDER BY col_date)::BIGINT AS month_to_date_cents
FROM days
