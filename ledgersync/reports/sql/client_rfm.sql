-- uses: ledger_facts
WITH buyers AS (
    SELECT client_id,
           (DATE '2026-07-01' - max(col_date) FILTER (feed = 'sales'))::INT AS recency_days,
           count(DISTINCT (store_id, txn_id)) FILTER (feed = 'sales') AS order_count,
           sum(amount_cents)::BIGINT AS net_cents
    FROM ledger_facts WHERE col_date < DATE '2026-07-01'
    GROUP BY client_id HAVING order_count > 0
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY net_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
