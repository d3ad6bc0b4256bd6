-- Sale headers with their date, time and order code worked out.
SELECT
    *,
    CASE WHEN date_key BETWEEN 10000000 AND 99999999
         THEN try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE END AS day,
    CASE WHEN time_s BETWEEN 0 AND 86399 THEN day + to_seconds(time_s) END AS happened_at,
    invoice_no || '/' || invoice_series AS order_code
FROM sale_header
