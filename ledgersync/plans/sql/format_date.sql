-- uses: decoded_headers
SELECT txn_id, date_key, strftime(day, '%Y-%m-%d') AS iso_date FROM decoded_headers
