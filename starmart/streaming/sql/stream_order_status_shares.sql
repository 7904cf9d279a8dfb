SELECT status, count(*) FILTER (order_id >= 0) AS real_orders, coalesce(sum(total_paid), 0) AS order_value,
    real_orders / nullif(sum(real_orders) OVER (), 0) AS order_share,
    order_value / nullif(sum(order_value) OVER (), 0) AS value_share
FROM changed_orders
GROUP BY status
