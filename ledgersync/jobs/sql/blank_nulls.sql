-- uses: union_feeds
SELECT coalesce(COLUMNS(* EXCLUDE (feed, date_key))::VARCHAR, '') FROM union_feeds
