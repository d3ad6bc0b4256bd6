-- uses: ledger_facts
SELECT client_id, row_number() OVER ranking AS place, net_cents,
       sum(net_cents) OVER ranking::BIGINT AS cumulative_cents,
       CASE WHEN (cumulative_cents - net_cents) * 100 < 80 * sum(net_cents) OVER () THEN 'A'
            WHEN (cumulative_cents - net_cents) * 100 < 95 * sum(net_cents) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT client_id, sum(amount_cents)::BIGINT AS net_cents FROM ledger_facts GROUP BY ALL)
WHERE net_cents > 0
WINDOW ranking AS (ORDER BY net_cents DESC, client_id)
