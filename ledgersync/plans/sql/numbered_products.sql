-- The catalogue with each code's number, and whether that number is listed.
SELECT
    *,
    CASE WHEN regexp_full_match(trim(product_code, ' '), '[0-9]+')
         THEN try_cast(trim(product_code, ' ') AS BIGINT) END AS product_number,
    coalesce(product_number IN (SELECT product_no FROM listed_product), false) AS is_listed
FROM product
