-- The order fact with its status, its channel and its day.
SELECT f.*, o.status, o.channel, o.seller_id AS order_seller_id, d.* EXCLUDE date_id
FROM fact_orders f JOIN dim_order o USING (order_id) LEFT JOIN dim_date d ON d.date_id = f.date_id
