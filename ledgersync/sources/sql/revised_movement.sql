SELECT * FROM main.movement ANTI JOIN movement_revision USING (txn_id)
UNION ALL
SELECT * EXCLUDE (deleted) FROM movement_revision WHERE NOT deleted
