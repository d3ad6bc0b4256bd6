-- uses: run_report
SELECT *, batch = max(batch) OVER (PARTITION BY feed) AS is_current
FROM (
    SELECT * FROM sync_cursor
    UNION ALL
    SELECT * EXCLUDE (rows_delivered) FROM run_report WHERE feed = 'returns' AND rows_delivered > 0
)
