SELECT txn_id, unit_price_cents, unit_price_cents / 100 AS unit_price FROM sale_price
