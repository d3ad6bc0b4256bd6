-- uses: home_feeds
WITH arrivals AS (
    SELECT *, raw.posted_at::DATE AS arrival_date FROM home_feeds
), days AS (
    SELECT feed, arrival_date,
           max([coalesce(date_key, 0), coalesce(col_time, 0), coalesce(col_nfno, 0)]) AS mark
    FROM arrivals GROUP BY ALL
), cursors AS (
    SELECT d.feed, d.arrival_date, greatest(max(earlier.mark), [0, 0, 0]) AS met
    FROM days d LEFT JOIN days earlier
      ON earlier.feed = d.feed AND earlier.arrival_date < d.arrival_date
    GROUP BY ALL
)
SELECT feed, arrival_date, met[1]::INT AS cursor_date_key, met[2]::INT AS cursor_time_s,
       met[3] AS cursor_invoice_no, date_key, col_time, col_nfno, client_internal_code,
       order_code, sku, quantity, total_value
FROM arrivals JOIN cursors USING (feed, arrival_date)
WHERE (date_key > met[1] OR date_key = met[1] AND col_time > met[2]
       OR date_key = met[1] AND col_time = met[2] AND col_nfno > met[3]) IS NOT TRUE
