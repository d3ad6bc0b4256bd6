SELECT * FROM main.sale_price ANTI JOIN sale_price_revision USING (txn_id)
UNION ALL
SELECT * EXCLUDE (deleted) FROM sale_price_revision WHERE NOT deleted
