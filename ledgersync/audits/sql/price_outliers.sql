WITH medians AS (
    SELECT product_code, list_sort(list(unit_price_cents))[(count(*) + 1) // 2] AS median_cents
    FROM sale_price WHERE unit_price_cents IS NOT NULL
    GROUP BY product_code HAVING count(*) >= 20
)
SELECT *, CASE WHEN unit_price_cents > 3 * median_cents THEN 'high'
               WHEN 3 * unit_price_cents < median_cents THEN 'low' END AS direction
FROM sale_price JOIN medians USING (product_code)
WHERE median_cents > 0 AND direction IS NOT NULL
