-- uses: union_feeds
SELECT coalesce(COLUMNS(* EXCLUDE (feed, date_key, quantity, total_value))::VARCHAR, ''),
       quantity, total_value
FROM union_feeds
