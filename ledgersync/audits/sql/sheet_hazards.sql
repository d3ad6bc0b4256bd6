-- uses: union_feeds
SELECT column_name,
       CASE WHEN left(cell, 1) IN ('=', '+', '@', '-') THEN 'runs_as_formula'
            WHEN regexp_full_match(cell, '0[0-9]+') THEN 'loses_leading_zeros'
            WHEN regexp_full_match(cell, '[0-9]{16,}') THEN 'loses_digits'
            WHEN regexp_full_match(cell, '[0-9]{1,4}/[0-9]{1,2}') THEN 'becomes_date' END AS hazard,
       count(*) AS cell_count, count(DISTINCT cell) AS value_count, min(cell) AS example
FROM union_feeds
UNPIVOT (cell FOR column_name IN (document, client_name, number, email, order_code, sku,
                                  product_description, category))
WHERE hazard IS NOT NULL
GROUP BY 1, 2
