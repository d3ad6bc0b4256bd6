-- uses: ledger_facts
SELECT sku,
       sum(if(feed = 'sales', qty_milli, 0))::BIGINT AS sold_milli,
       sum(if(feed = 'returns', -qty_milli, 0))::BIGINT AS returned_milli,
       sum(if(feed = 'sales', amount_cents, 0))::BIGINT AS sold_cents,
       sum(if(feed = 'returns', -amount_cents, 0))::BIGINT AS returned_cents,
       count(DISTINCT client_id) FILTER (feed = 'returns') AS returning_clients,
       CASE WHEN sold_milli > 0 THEN returned_milli / sold_milli END AS quantity_rate,
       CASE WHEN sold_cents > 0 THEN returned_cents / sold_cents END AS amount_rate
FROM ledger_facts GROUP BY sku
