-- uses: ledger_facts, revised_facts
SELECT feed, store_id, date_trunc('month', col_date)::DATE AS month,
       count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_after,
       sum(if(is_new, 0, qty_milli))::BIGINT AS milli_before,
       sum(if(is_new, qty_milli, 0))::BIGINT AS milli_after,
       sum(if(is_new, 0, amount_cents))::BIGINT AS cents_before,
       sum(if(is_new, amount_cents, 0))::BIGINT AS cents_after,
       count(DISTINCT client_id) FILTER (NOT is_new) AS clients_before,
       count(DISTINCT client_id) FILTER (is_new) AS clients_after
FROM (SELECT *, false AS is_new FROM ledger_facts UNION ALL SELECT *, true FROM revised_facts)
GROUP BY 1, 2, 3
