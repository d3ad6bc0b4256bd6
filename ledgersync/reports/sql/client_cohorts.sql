-- uses: ledger_facts
WITH sales AS (
    SELECT *, date_trunc('month', min(col_date) OVER (PARTITION BY client_id))::DATE AS cohort_month
    FROM ledger_facts WHERE feed = 'sales'
), sizes AS (
    SELECT cohort_month, count(DISTINCT client_id) AS cohort_size FROM sales GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, col_date)::INT AS months_since,
       count(DISTINCT client_id) AS active_clients, cohort_size,
       active_clients / cohort_size AS retention, sum(amount_cents)::BIGINT AS sales_cents
FROM sales JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
