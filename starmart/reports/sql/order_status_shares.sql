SELECT status, count(*) AS order_rows, count(*) FILTER (order_id >= 0) AS real_orders,
    sum(order_total) AS order_value, (sum(real_orders) OVER ())::BIGINT AS orders_all_statuses,
    sum(order_value) OVER () AS value_all_statuses, real_orders / nullif(orders_all_statuses, 0) AS order_share,
    order_value / nullif(value_all_statuses, 0) AS value_share
FROM described_orders
GROUP BY status
