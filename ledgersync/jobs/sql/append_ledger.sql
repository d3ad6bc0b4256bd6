-- uses: deliverable_rows
SELECT feed, dense_rank() OVER (PARTITION BY feed ORDER BY date_key > 20251231) AS batch,
       * EXCLUDE (feed)
FROM deliverable_rows
