-- uses: home_feeds
SELECT feed, date_key, col_time, col_nfno, raw.qty_milli,
       coalesce(raw.unit_price_cents, raw.amount) AS source_value,
       col_date, payment_date, quantity, total_value
FROM home_feeds
