-- uses: decoded_movements
SELECT txn_id, qty_milli, price_cents, discount_cents, amount
FROM decoded_movements WHERE qty_milli < 0
