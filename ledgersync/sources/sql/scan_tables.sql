-- uses: source_cells
WITH source_rows AS (
    SELECT table_name, row_no, count(cell) = count(*) AS is_complete FROM source_cells GROUP BY ALL
)
SELECT table_name, count(row_no) AS row_count, count(*) FILTER (is_complete) AS complete_rows
FROM (SELECT unnest(['sale_header', 'sale_line', 'sale_price', 'movement', 'return_invoice',
                     'client', 'product', 'category']) AS table_name)
LEFT JOIN source_rows USING (table_name)
GROUP BY ALL
