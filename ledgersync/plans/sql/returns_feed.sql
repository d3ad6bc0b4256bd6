-- uses: union_feeds
SELECT * EXCLUDE (feed) FROM union_feeds WHERE feed = 'returns'
