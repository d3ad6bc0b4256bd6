-- Both feeds for all stores and products, with the source values beside the feed's columns.
-- uses: decoded_headers, decoded_movements, numbered_products
WITH items AS (
    SELECT 'sales' AS feed, h.store_id, h.txn_id, h.client_id, h.date_key, h.day, h.time_s,
           h.invoice_no, h.order_code, h.posted_at, l.product_code, l.qty_milli,
           p.unit_price_cents, NULL::DOUBLE AS amount, p.unit_price_cents / 100 AS total_value
    FROM sale_line l
    JOIN decoded_headers h ON h.txn_id = l.txn_id
    JOIN sale_price p
      ON p.txn_id = l.txn_id AND p.store_id = l.store_id AND p.product_code = l.product_code
    UNION ALL
    SELECT 'returns', m.store_id, m.txn_id, m.client_id, m.date_key, m.day, m.time_s,
           i.invoice_no, m.order_code, greatest(m.posted_at, i.posted_at), m.product_code,
           m.qty_milli, NULL, m.amount, round_even(m.amount * 100, 0) / 100 + 0.0
    FROM decoded_movements m
    JOIN return_invoice i ON i.txn_id = m.txn_id AND i.store_id = m.store_id
    WHERE m.qty_milli < 0
)
SELECT
    feed,
    time_s AS col_time,
    invoice_no AS col_nfno,
    day AS col_date,
    tax_id AS document,
    client_id AS client_internal_code,
    client_name,
    '(' || substr(area_code, 1, 2) || ')' || substr(phone, 1, 9) AS number,
    email,
    order_code,
    day AS payment_date,
    trim(product_code, ' ') AS sku,
    product_name AS product_description,
    category_name AS category,
    qty_milli / 1000 AS quantity,
    total_value,
    date_key,
    struct_pack(store_id, txn_id, posted_at, category_id, is_listed, qty_milli, unit_price_cents,
                amount) AS raw
FROM items
JOIN client USING (client_id)
JOIN numbered_products USING (product_code)
JOIN category USING (category_id)
