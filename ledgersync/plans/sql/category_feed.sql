-- uses: chain_feeds
SELECT * EXCLUDE (raw) FROM chain_feeds WHERE raw.store_id = 1 AND raw.category_id = 5
