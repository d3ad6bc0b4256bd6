-- uses: decoded_movements, decoded_headers
WITH documents AS (
    SELECT store_id, doc, order_code,
           nullif(regexp_extract(doc, '^ *([0-9]+) */', 1), '')::BIGNUM || '/' ||
           upper(nullif(regexp_extract(split_part(doc, '/', 2), '^ *([0-9A-Za-z]+)', 1), ''))
               AS suggested_code,
           count(*) AS item_count
    FROM decoded_movements WHERE qty_milli < 0 GROUP BY ALL
)
SELECT *, EXISTS (FROM decoded_headers h
                  WHERE h.store_id = d.store_id AND h.order_code = d.order_code) AS names_other_sale
FROM documents d
WHERE suggested_code <> order_code
  AND EXISTS (FROM decoded_headers h
              WHERE h.store_id = d.store_id AND h.order_code = suggested_code)
