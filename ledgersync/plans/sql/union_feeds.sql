-- uses: home_feeds
SELECT * EXCLUDE (raw) FROM home_feeds
