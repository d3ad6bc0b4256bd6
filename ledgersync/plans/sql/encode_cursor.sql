-- uses: decoded_headers
SELECT date_key, time_s, invoice_no, coalesce(date_key, 0) AS cursor_date_key,
       coalesce(time_s, 0) AS cursor_time_s, coalesce(invoice_no, 0) AS cursor_invoice_no,
       strftime(day, '%Y%m%d')::INT AS valid_date_key
FROM decoded_headers
