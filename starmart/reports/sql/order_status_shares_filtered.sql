SELECT seller_id, count(*) FILTER (order_id >= 0 AND status IN ('Cancelado', 'Rechazado')) AS real_orders,
    sum(order_total) FILTER (status IN ('Cancelado', 'Rechazado')) AS order_value,
    count(*) FILTER (order_id >= 0) AS orders_all_statuses, sum(order_total) AS value_all_statuses,
    real_orders / nullif(orders_all_statuses, 0) AS order_share,
    order_value / nullif(value_all_statuses, 0) AS value_share
FROM described_orders
WHERE year = 2013 AND channel = 'Presencial'
GROUP BY seller_id
