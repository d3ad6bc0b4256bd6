-- uses: deliverable_rows
WITH traced AS (
    SELECT feed, date_key,
           (SELECT min(batch) FROM sync_cursor c
            WHERE c.feed = r.feed
              AND (r.date_key > c.date_key OR r.date_key = c.date_key AND (col_time > time_s
                   OR col_time = time_s AND col_nfno > invoice_no)) IS NOT TRUE) AS covering,
           (SELECT coalesce(max(batch), 0) + 1 FROM sync_cursor c WHERE c.feed = r.feed) AS next
    FROM deliverable_rows r
)
SELECT feed, coalesce(covering, next) AS batch, covering IS NULL AS pending,
       count(*) AS row_count, min(date_key) AS first_date_key, max(date_key) AS last_date_key
FROM traced GROUP BY ALL
