-- The feed rows after the origin, which a first sync delivers.
-- uses: union_feeds
SELECT * FROM union_feeds
WHERE date_key > 0 OR date_key = 0 AND (col_time > 0 OR col_time = 0 AND col_nfno > 0)
