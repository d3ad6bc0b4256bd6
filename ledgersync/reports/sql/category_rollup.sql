-- uses: ledger_facts
WITH levels AS (
    SELECT CASE grouping(month, category_id, sku)
               WHEN 0 THEN 'sku' WHEN 1 THEN 'category' WHEN 3 THEN 'month' ELSE 'total'
           END AS level,
           month, category_id, sku, sum(qty_milli)::BIGINT AS qty_milli,
           sum(amount_cents)::BIGINT AS net_cents, count(DISTINCT client_id) AS client_count
    FROM (SELECT *, date_trunc('month', col_date)::DATE AS month FROM ledger_facts)
    GROUP BY ROLLUP (month, category_id, sku) HAVING count(*) > 0
)
SELECT later.*, earlier.net_cents AS year_before_cents
FROM levels later LEFT JOIN levels earlier
  ON earlier.level = later.level AND earlier.month + INTERVAL 12 MONTH = later.month
 AND earlier.category_id IS NOT DISTINCT FROM later.category_id
 AND earlier.sku IS NOT DISTINCT FROM later.sku
