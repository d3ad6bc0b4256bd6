-- uses: chain_feeds
WITH arrivals AS (
    SELECT feed, raw.store_id, date_key, col_time, col_nfno, col_date,
           [date_key, coalesce(col_time, 0), coalesce(col_nfno, 0)] AS mark,
           raw.posted_at::DATE AS arrival_date,
           date_key > strftime(arrival_date, '%Y%m%d')::INT AS is_future
    FROM chain_feeds WHERE raw.is_listed AND raw.store_id IS NOT NULL AND date_key IS NOT NULL
), met AS (
    SELECT *, coalesce(max(mark) OVER earlier, [0, 0, 0]) AS p,
           coalesce(max(mark) FILTER (NOT is_future) OVER earlier, [0, 0, 0]) AS o
    FROM arrivals
    WINDOW earlier AS (PARTITION BY feed, store_id ORDER BY arrival_date
                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
), judged AS (
    SELECT *,
           date_key > p[1] OR date_key = p[1]
               AND (col_time > p[2] OR col_time = p[2] AND col_nfno > p[3]) AS is_delivered,
           date_key > o[1] OR date_key = o[1]
               AND (col_time > o[2] OR col_time = o[2] AND col_nfno > o[3]) AS is_due
    FROM met
)
SELECT feed, store_id, count(*) FILTER (is_future) AS future_rows,
       min(arrival_date) FILTER (is_future) AS first_arrival,
       max(date_key) FILTER (is_future) AS furthest_date_key,
       count(col_date) FILTER (NOT is_future AND is_due AND is_delivered IS NOT TRUE) AS blocked_rows
FROM judged GROUP BY ALL HAVING future_rows > 0
