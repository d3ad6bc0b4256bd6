-- One row per basket and sku in it, with the number of all baskets.
SELECT *, count(DISTINCT basket) OVER () AS all_baskets
FROM (
    SELECT DISTINCT store_id || ':' || txn_id AS basket, trim(product_code, ' ') AS sku
    FROM sale_line WHERE qty_milli > 0 AND basket IS NOT NULL AND sku IS NOT NULL
)
