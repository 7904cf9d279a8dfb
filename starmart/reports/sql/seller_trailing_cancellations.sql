SELECT DISTINCT seller_id, order_date, count(*) OVER span AS trailing_orders,
    count(*) FILTER (status = 6) OVER span AS trailing_cancelled,
    trailing_cancelled / trailing_orders AS cancelled_share
FROM (SELECT * REPLACE (coalesce(seller_id, -1) AS seller_id) FROM order_header)
WINDOW span AS (PARTITION BY seller_id ORDER BY order_date RANGE INTERVAL 89 DAYS PRECEDING)
