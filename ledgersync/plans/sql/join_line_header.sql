SELECT txn_id, l.store_id AS line_store_id, product_code, qty_milli, h.* EXCLUDE (txn_id)
FROM sale_line l JOIN sale_header h USING (txn_id)
