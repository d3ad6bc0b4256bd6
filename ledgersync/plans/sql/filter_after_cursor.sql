-- uses: saved_cursors
SELECT h.*
FROM sale_header h
JOIN saved_cursors ON feed = 'sales'
WHERE date_key > at_date
   OR date_key = at_date AND time_s > at_time
   OR date_key = at_date AND time_s = at_time AND invoice_no > at_invoice
