-- uses: decoded_headers
SELECT txn_id, date_key, day AS col_date FROM decoded_headers
