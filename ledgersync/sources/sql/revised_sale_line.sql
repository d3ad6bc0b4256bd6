SELECT * FROM main.sale_line ANTI JOIN sale_line_revision USING (txn_id)
UNION ALL
SELECT * EXCLUDE (deleted) FROM sale_line_revision WHERE NOT deleted
