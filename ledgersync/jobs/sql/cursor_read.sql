-- uses: saved_cursors, run_report
SELECT feed, at_date AS date_key, at_time AS time_s, at_invoice AS invoice_no,
       rows_delivered AS pending_rows
FROM saved_cursors JOIN run_report USING (feed)
