-- uses: deliverable_rows
WITH staged AS (
    SELECT *,
           CASE WHEN date_key <= 20251231 THEN 1 WHEN date_key <= 20260131 THEN 2 ELSE 3 END AS run
    FROM deliverable_rows
), runs AS (
    SELECT run, feed, count(date_key) AS rows_delivered,
           max([coalesce(date_key, 0), coalesce(col_time, 0), coalesce(col_nfno, 0)]) AS mark
    FROM (SELECT unnest([1, 2, 3, 4]) AS run, feed FROM (VALUES ('sales'), ('returns')) f (feed))
    LEFT JOIN staged USING (run, feed)
    GROUP BY run, feed
)
SELECT run, feed, rows_delivered, count(nullif(rows_delivered, 0)) OVER so_far AS batch,
       (max(mark) OVER so_far)[1]::INT AS date_key, (max(mark) OVER so_far)[2]::INT AS time_s,
       (max(mark) OVER so_far)[3] AS invoice_no
FROM runs
WINDOW so_far AS (PARTITION BY feed ORDER BY run)
