-- uses: initial_load
WITH stored AS (
    SELECT feed, rows_delivered, (count(nullif(rows_delivered, 0)) OVER ())::INT AS batches
    FROM initial_load
)
SELECT feed, unnest([rows_delivered, 0]) AS rows_delivered, unnest([1, 2]) AS run,
       batches AS stored_batches, batches AS commits
FROM stored
