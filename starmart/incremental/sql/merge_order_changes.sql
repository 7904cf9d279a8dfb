SELECT * EXCLUDE total_paid, coalesce(seller_id, -1) AS fact_seller_id, total_paid AS order_total
FROM changed_orders
