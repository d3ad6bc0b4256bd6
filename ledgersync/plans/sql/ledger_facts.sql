-- A sale's amount is rounded half to even in whole numbers.
-- uses: chain_feeds
WITH priced AS (
    SELECT *, raw.qty_milli::HUGEINT * raw.unit_price_cents AS gross,
           abs(gross) // 1000 AS whole, abs(gross) % 1000 AS rest
    FROM chain_feeds
)
SELECT
    feed, raw.store_id, raw.txn_id, col_date, client_internal_code AS client_id, sku,
    raw.category_id, raw.qty_milli,
    CASE feed
        WHEN 'sales'
        THEN (sign(gross) * (whole + (rest > 500 OR rest = 500 AND whole % 2 = 1)::INT))::BIGINT
        ELSE round_even(raw.amount * 100, 0)::BIGINT
    END AS amount_cents
FROM priced
WHERE raw.store_id IS NOT NULL AND col_date IS NOT NULL AND amount_cents IS NOT NULL
