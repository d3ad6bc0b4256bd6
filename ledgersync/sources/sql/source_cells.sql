-- Every value of the source tables as text, with the number of its row.
SELECT 'sale_header' AS table_name, *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM sale_header)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'sale_line', *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM sale_line)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'sale_price', *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM sale_price)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'movement', *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM movement)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'return_invoice', *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM return_invoice)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'client', *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM client)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'product', *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM product)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'category', *
FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM category)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
