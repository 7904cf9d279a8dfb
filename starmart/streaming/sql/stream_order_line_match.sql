SELECT line_id, order_id, product_id, seller_id, order_date,
    (epoch_us(l.recorded_at) - epoch_us(h.recorded_at)) // 1000000 AS delay_seconds
FROM order_line l JOIN order_header h USING (order_id)
WHERE l.recorded_at BETWEEN h.recorded_at - INTERVAL 24 HOURS AND h.recorded_at + INTERVAL 24 HOURS
