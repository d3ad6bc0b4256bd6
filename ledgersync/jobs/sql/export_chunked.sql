-- uses: union_feeds
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY feed DESC, date_key NULLS FIRST, col_time NULLS FIRST,
                                          col_nfno NULLS FIRST) AS position
    FROM union_feeds
)
SELECT position, feed, (position - min(position) OVER (PARTITION BY feed)) // 100 + 1 AS chunk,
       date_key, col_time, col_nfno
FROM placed
