SELECT date_id, status, count(*) AS real_orders, sum(total_paid) AS order_value
FROM changed_orders
WHERE order_id >= 0
GROUP BY ALL
