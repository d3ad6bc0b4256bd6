-- uses: decoded_movements
SELECT txn_id, doc, order_code FROM decoded_movements WHERE qty_milli < 0
