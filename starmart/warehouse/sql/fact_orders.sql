SELECT order_id, coalesce(seller_id, -1) AS seller_id, date_id, total_paid AS order_total FROM dim_order
