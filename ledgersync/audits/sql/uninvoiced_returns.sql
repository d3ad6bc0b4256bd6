-- uses: decoded_movements
SELECT store_id, date_trunc('month', day)::DATE AS month, count(*) AS item_count,
       count(DISTINCT txn_id) AS txn_count,
       coalesce(sum(round_even(amount * 100, 0)::BIGINT), 0)::BIGINT AS amount_cents
FROM decoded_movements ANTI JOIN return_invoice USING (txn_id, store_id)
WHERE qty_milli < 0 AND client_id IS DISTINCT FROM 0 AND store_id IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
