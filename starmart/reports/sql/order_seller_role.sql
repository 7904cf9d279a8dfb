WITH sellers AS (SELECT DISTINCT seller_id, full_name FROM dim_seller)
SELECT own.seller_id, via.seller_id AS order_seller_id,
    if(own.seller_id IS NULL, 'Unknown', own.full_name) AS seller_name,
    if(via.seller_id IS NULL, 'Unknown', via.full_name) AS order_seller_name,
    count(*) AS order_rows, count(*) FILTER (order_id >= 0) AS real_orders, sum(order_total) AS order_value
FROM described_orders f
LEFT JOIN sellers own ON own.seller_id = f.seller_id
LEFT JOIN sellers via ON via.seller_id = f.order_seller_id
GROUP BY ALL
