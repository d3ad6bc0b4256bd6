-- uses: basket_members
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS baskets FROM basket_members
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_count, a.baskets AS count_a,
       b.baskets AS count_b, pair_count / count_a AS confidence_ab,
       pair_count / count_b AS confidence_ba,
       pair_count * max(a.all_baskets) / (count_a * count_b) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.sku < b.sku
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3
