SELECT product_code, count(*) AS row_count, regr_slope(y, x) AS elasticity,
       regr_intercept(y, x) AS intercept, corr(y, x) ^ 2 AS r_squared
FROM (SELECT *, ln(price_cents / 100) AS x, ln(qty_milli / 1000) AS y
      FROM movement WHERE qty_milli > 0 AND price_cents > 0 AND product_code IS NOT NULL)
GROUP BY product_code
HAVING count(*) >= 30 AND count(DISTINCT price_cents) > 1 AND count(DISTINCT qty_milli) > 1
