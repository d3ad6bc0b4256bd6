-- uses: union_feeds
SELECT * REPLACE (if(feed = 'returns', 0.0 - total_value, total_value) AS total_value)
FROM union_feeds WHERE date_key BETWEEN 20260101 AND 20260131
