SELECT client_id, area_code, phone,
       '(' || substr(area_code, 1, 2) || ')' || substr(phone, 1, 9) AS number
FROM client
