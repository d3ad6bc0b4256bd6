-- uses: home_feeds
WITH waits AS (
    SELECT feed, greatest(raw.posted_at::DATE - col_date, 0)::INT AS wait_days,
           count(*) AS rows_arriving
    FROM home_feeds WHERE col_date IS NOT NULL GROUP BY ALL
)
SELECT w.*, sum(if(o.wait_days > w.wait_days, o.rows_arriving, 0))::BIGINT AS rows_out,
       (sum(o.rows_arriving) - rows_out) / sum(o.rows_arriving) AS share_in
FROM waits w JOIN waits o USING (feed)
GROUP BY 1, 2, 3
