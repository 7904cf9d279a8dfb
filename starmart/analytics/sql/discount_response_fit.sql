SELECT product_id, count(*) AS line_count,
    if(count(DISTINCT quantity) = 1, 0, regr_slope(ln(quantity), discount)) AS slope,
    avg(ln(quantity)) - slope * avg(discount) AS intercept,
    if(count(DISTINCT quantity) = 1, NULL, corr(ln(quantity), discount) ** 2) AS r_squared
FROM order_line
WHERE discount IS NOT NULL AND quantity > 0
GROUP BY product_id
HAVING count(*) >= 30 AND count(DISTINCT discount) >= 2
