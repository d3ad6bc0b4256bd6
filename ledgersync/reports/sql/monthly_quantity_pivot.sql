-- uses: ledger_facts
WITH months AS (
    SELECT store_id, sku, year(col_date)::INT AS year, strftime(col_date, 'm%m') AS month,
           sum(qty_milli)::BIGINT AS milli
    FROM ledger_facts GROUP BY ALL
), years AS (
    SELECT store_id, sku, year, sum(milli)::BIGINT AS year_milli FROM months GROUP BY ALL
)
SELECT *
FROM months PIVOT (max(milli) FOR month IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08',
                                            'm09', 'm10', 'm11', 'm12'))
JOIN years USING (store_id, sku, year)
