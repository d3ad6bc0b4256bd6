-- uses: home_feeds
SELECT * EXCLUDE (feed, raw) REPLACE (
    date_key AS col_date, date_key AS payment_date,
    raw.qty_milli AS quantity, raw.amount AS total_value)
FROM home_feeds WHERE feed = 'returns'
