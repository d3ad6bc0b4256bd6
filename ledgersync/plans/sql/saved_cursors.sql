-- Each feed's highest batch in sync_cursor, or batch 0 at the origin.
SELECT feed, coalesce(batch, 0) AS batch, coalesce(date_key, 0) AS at_date,
       coalesce(time_s, 0) AS at_time, coalesce(invoice_no, 0) AS at_invoice
FROM (VALUES ('sales'), ('returns')) feeds (feed)
LEFT JOIN sync_cursor USING (feed)
QUALIFY row_number() OVER (PARTITION BY feed ORDER BY sync_cursor.batch DESC) = 1
