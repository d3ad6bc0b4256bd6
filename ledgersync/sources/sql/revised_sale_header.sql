SELECT * FROM main.sale_header ANTI JOIN sale_header_revision USING (txn_id)
UNION ALL
SELECT * EXCLUDE (deleted) FROM sale_header_revision WHERE NOT deleted
