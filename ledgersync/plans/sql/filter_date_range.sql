SELECT * FROM sale_header WHERE date_key BETWEEN 20260101 AND 20260131
