SELECT client_id, * EXCLUDE (client_id) FROM sale_header JOIN client USING (client_id)
