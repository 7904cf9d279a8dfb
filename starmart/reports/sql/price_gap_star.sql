SELECT order_id, product_id, f.seller_id, f.name AS product_name, color, full_name AS seller_name,
    territory_name, status, channel, year, month_name, quantity, total_gap
FROM described_gaps f LEFT JOIN seller_snowflake USING (seller_id) LEFT JOIN dim_order USING (order_id)
