-- uses: decoded_headers, decoded_movements
WITH checked AS (
    SELECT 'sale_header' AS source, *, if(invoice_no IS NULL, 'no_invoice', NULL) AS own_fault
    FROM decoded_headers
    UNION ALL BY NAME
    SELECT 'movement' AS source, *, if(amount IS NULL, 'no_amount', NULL) AS own_fault
    FROM decoded_movements
)
SELECT source, txn_id, store_id, date_key, time_s,
       concat_ws(',',
           if(txn_id IS NULL, 'no_txn', NULL),
           if(store_id IS NULL, 'no_store', NULL),
           if(client_id IS NULL, 'no_client', NULL),
           if(day IS NULL, 'bad_date', NULL),
           if(day > posted_at::DATE, 'future_date', NULL),
           if(time_s BETWEEN 0 AND 86399, NULL, 'bad_time'),
           own_fault) AS faults
FROM checked
WHERE faults <> ''
