-- Keys and the remaining columns of each table are brought into one shape, as lists of text.
WITH keyed (table_name, key, rest) AS (
    SELECT 'sale_header', [txn_id]::VARCHAR[],
           [store_id, client_id, date_key, time_s, invoice_no]::VARCHAR[] || [invoice_series]
    FROM sale_header
    UNION ALL
    SELECT 'sale_price', [txn_id, store_id]::VARCHAR[] || [product_code],
           [unit_price_cents::VARCHAR]
    FROM sale_price
    UNION ALL
    SELECT 'return_invoice', [txn_id, store_id]::VARCHAR[], [invoice_no::VARCHAR]
    FROM return_invoice
    UNION ALL
    SELECT 'client', [client_id::VARCHAR], [tax_id, client_name, area_code, phone, email]
    FROM client
    UNION ALL
    SELECT 'product', [product_code], [product_name, category_id::VARCHAR] FROM product
    UNION ALL
    SELECT 'category', [category_id::VARCHAR], [category_name] FROM category
), keys AS (
    SELECT table_name, key, list_count(key) = len(key) AS is_key, count(*) AS n,
           count(DISTINCT rest) AS versions
    FROM keyed GROUP BY ALL
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (NOT is_key), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (is_key) AS key_count,
       count(*) FILTER (is_key AND n > 1) AS repeated_keys,
       count(*) FILTER (is_key AND versions > 1) AS conflicting_keys,
       coalesce(max(n) FILTER (is_key), 0) AS max_rows_per_key
FROM (SELECT unnest(['sale_header', 'sale_price', 'return_invoice', 'client', 'product',
                     'category']) AS table_name)
LEFT JOIN keys USING (table_name)
GROUP BY ALL
