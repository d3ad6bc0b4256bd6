-- uses: source_cells
SELECT table_name, column_name, count(row_no) AS row_count,
       count(row_no) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(DISTINCT cell) AS distinct_count
FROM information_schema.columns LEFT JOIN source_cells USING (table_name, column_name)
WHERE table_name IN ('sale_header', 'sale_line', 'sale_price', 'movement', 'return_invoice',
                     'client', 'product', 'category')
GROUP BY ALL
