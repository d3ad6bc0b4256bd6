SELECT m.* REPLACE (greatest(m.posted_at, i.posted_at) AS posted_at), invoice_no
FROM movement m JOIN return_invoice i USING (txn_id, store_id)
WHERE qty_milli < 0
