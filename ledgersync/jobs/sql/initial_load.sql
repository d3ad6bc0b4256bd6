-- uses: deliverable_rows
WITH marks AS (
    SELECT feed, count(date_key) AS rows_delivered,
           max([coalesce(date_key, 0), coalesce(col_time, 0), coalesce(col_nfno, 0)]) AS mark
    FROM (VALUES ('sales'), ('returns')) feeds (feed) LEFT JOIN deliverable_rows USING (feed)
    GROUP BY feed
)
SELECT feed, rows_delivered, mark[1]::INT AS date_key, mark[2]::INT AS time_s,
       mark[3] AS invoice_no
FROM marks
