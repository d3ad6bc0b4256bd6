SELECT txn_id, qty_milli, qty_milli / 1000 AS quantity FROM sale_line
