SELECT d.*, count(*) FILTER (order_id >= 0) AS real_orders, sum(order_total) AS order_value
FROM dim_date d LEFT JOIN fact_orders USING (date_id)
GROUP BY ALL
