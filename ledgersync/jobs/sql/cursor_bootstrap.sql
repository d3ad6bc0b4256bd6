-- uses: initial_load
SELECT feed, 0 AS date_key, 0 AS time_s, 0::BIGINT AS invoice_no, rows_delivered AS pending_rows
FROM initial_load
