-- uses: decoded_headers
WITH invoices AS (
    SELECT store_id, invoice_series, invoice_no, min(happened_at) AS issued_at,
           count(DISTINCT txn_id) > 1 AS is_reused
    FROM decoded_headers WHERE store_id IS NOT NULL AND order_code IS NOT NULL GROUP BY ALL
), paired AS (
    SELECT i.*, max(p.invoice_no) AS previous_no,
           arg_max(p.issued_at, p.invoice_no) AS previous_issued_at
    FROM invoices i LEFT JOIN invoices p
      ON p.store_id = i.store_id AND p.invoice_series = i.invoice_series
     AND p.invoice_no < i.invoice_no AND p.issued_at IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, invoice_series, invoice_no, issued_at, is_reused,
       coalesce(issued_at < previous_issued_at, false) AS is_early, previous_no, previous_issued_at
FROM paired WHERE is_reused OR is_early
