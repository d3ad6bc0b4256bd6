WITH RECURSIVE keys AS (
    SELECT client_id, array_to_string(digits, '') AS key
    FROM (SELECT client_id, regexp_extract_all(tax_id, '[0-9]') AS digits FROM client)
    WHERE len(digits) IN (11, 14) AND list_unique(digits) > 1 AND client_id IS NOT NULL
    UNION
    SELECT client_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM client WHERE contains(email, '@') AND client_id IS NOT NULL
), reachable (client_id, other) AS (
    SELECT client_id, client_id FROM client WHERE client_id IS NOT NULL
    UNION
    SELECT r.client_id, b.client_id
    FROM reachable r JOIN keys a ON a.client_id = r.other JOIN keys b ON b.key = a.key
)
SELECT client_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY client_id
