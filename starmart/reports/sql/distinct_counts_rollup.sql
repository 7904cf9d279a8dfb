SELECT (2 - bit_count(grouping(year, quarter)))::INT AS depth, year, quarter,
    count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count,
    count(DISTINCT seller_id) AS seller_count
FROM described_gaps
WHERE unit_gap > 0
GROUP BY ROLLUP (year, quarter)
HAVING count(*) > 0
