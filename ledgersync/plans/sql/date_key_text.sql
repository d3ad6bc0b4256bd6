SELECT txn_id, date_key, date_key::VARCHAR AS date_text FROM sale_header
