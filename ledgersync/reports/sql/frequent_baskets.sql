-- uses: basket_members
WITH RECURSIVE occurrences (basket, all_baskets, skus) AS (
    SELECT basket, all_baskets, [sku] FROM basket_members
    UNION ALL
    SELECT o.basket, o.all_baskets, list_append(skus, sku)
    FROM occurrences o JOIN basket_members m ON m.basket = o.basket AND sku > skus[-1]
    QUALIFY count(*) OVER (PARTITION BY skus, sku) >= greatest(5, o.all_baskets / 2000)
)
SELECT skus, len(skus)::INT AS set_size, count(*) AS basket_count,
       count(*) / max(all_baskets) AS support
FROM occurrences WHERE len(skus) > 1 GROUP BY skus
