-- Both feeds of store 1 and the listed products, with their source values.
-- uses: chain_feeds
SELECT * FROM chain_feeds WHERE raw.store_id = 1 AND raw.is_listed
