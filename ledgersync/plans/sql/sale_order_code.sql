-- uses: decoded_headers
SELECT txn_id, invoice_no, invoice_series, order_code FROM decoded_headers
