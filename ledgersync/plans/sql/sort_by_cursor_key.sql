-- uses: union_feeds
SELECT *, row_number() OVER (
    ORDER BY feed DESC, date_key NULLS FIRST, col_time NULLS FIRST, col_nfno NULLS FIRST,
             document NULLS FIRST, client_internal_code, client_name NULLS FIRST,
             number NULLS FIRST, email NULLS FIRST, order_code NULLS FIRST, sku,
             product_description NULLS FIRST, category NULLS FIRST, quantity NULLS FIRST,
             total_value NULLS FIRST
) AS position
FROM union_feeds
