-- Movements with their date, time, order code and unrounded amount worked out.
SELECT
    *,
    CASE WHEN date_key BETWEEN 10000000 AND 99999999
         THEN try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE END AS day,
    CASE WHEN time_s BETWEEN 0 AND 86399 THEN day + to_seconds(time_s) END AS happened_at,
    CASE WHEN contains(doc, '/')
         THEN split_part(doc, '/', 1) || '/' || substr(doc, strpos(doc, '/') + 1, 2)
         ELSE '/' || substr(doc, 1, 2) END AS order_code,
    qty_milli::HUGEINT * price_cents - 1000 * abs(discount_cents::HUGEINT) AS millicents,
    millicents::DOUBLE / 100000 AS amount
FROM movement
