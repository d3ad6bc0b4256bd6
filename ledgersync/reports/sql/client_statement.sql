-- uses: ledger_facts
SELECT client_id, row_number() OVER account AS entry_no, col_date, feed, store_id, txn_id,
       amount_cents, sum(amount_cents) OVER account::BIGINT AS running_cents
FROM (SELECT client_id, col_date, feed, store_id, txn_id, sum(amount_cents)::BIGINT AS amount_cents
      FROM ledger_facts GROUP BY ALL)
WINDOW account AS (PARTITION BY client_id ORDER BY col_date, feed DESC, store_id, txn_id)
