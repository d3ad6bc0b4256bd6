-- uses: incremental_sync, saved_cursors
WITH marks AS (
    SELECT feed, count(s.batch) AS rows_delivered, max(coalesce(s.batch, c.batch)) AS batch,
           max(CASE WHEN s.batch IS NULL THEN [at_date, at_time, at_invoice]
                    ELSE [date_key, coalesce(col_time, 0), coalesce(col_nfno, 0)] END) AS mark
    FROM saved_cursors c LEFT JOIN incremental_sync s USING (feed)
    GROUP BY feed
)
SELECT feed, rows_delivered, batch, mark[1]::INT AS date_key, mark[2]::INT AS time_s,
       mark[3] AS invoice_no
FROM marks
