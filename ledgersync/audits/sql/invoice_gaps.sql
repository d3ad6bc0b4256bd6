SELECT store_id, invoice_series, invoice_no + 1 AS first_missing,
       lead(invoice_no) OVER series - 1 AS last_missing,
       last_missing - invoice_no AS missing_count
FROM sale_header
WHERE store_id IS NOT NULL AND invoice_series IS NOT NULL AND invoice_no IS NOT NULL
WINDOW series AS (PARTITION BY store_id, invoice_series ORDER BY invoice_no)
QUALIFY missing_count > 0
