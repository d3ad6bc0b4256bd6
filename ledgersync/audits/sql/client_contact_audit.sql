WITH parts AS (
    SELECT *, regexp_extract_all(tax_id, '[0-9]') AS digits,
           string_split(trim(email, ' '), '@') AS halves
    FROM client
)
SELECT
    client_id,
    CASE WHEN coalesce(trim(tax_id, ' '), '') = '' THEN 'missing'
         WHEN len(digits) IN (11, 14) AND list_unique(digits) > 1 THEN 'ok'
         ELSE 'malformed' END AS tax_status,
    CASE WHEN '' IN (coalesce(trim(area_code, ' '), ''), coalesce(trim(phone, ' '), ''))
             THEN 'missing'
         WHEN length(area_code) > 2 OR length(phone) > 9 THEN 'cut'
         WHEN regexp_full_match(area_code, '[0-9]{2}') AND regexp_full_match(phone, '[0-9]{8,9}')
             THEN 'ok'
         ELSE 'malformed' END AS phone_status,
    CASE WHEN coalesce(trim(email, ' '), '') = '' THEN 'missing'
         WHEN NOT contains(trim(email, ' '), ' ') AND len(halves) = 2 AND halves[1] <> ''
              AND contains(halves[2], '.') THEN 'ok'
         ELSE 'malformed' END AS email_status,
    (SELECT count(*) FROM sale_header h WHERE h.client_id = parts.client_id) AS sale_count
FROM parts
