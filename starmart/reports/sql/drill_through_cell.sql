SELECT order_id, f.date_id, f.seller_id, full_name AS seller_name, channel, currency_id, quantity, net_price,
    rate, amount
FROM fact_currency_sales f LEFT JOIN seller_snowflake USING (seller_id) JOIN dim_order USING (order_id)
WHERE f.date_id // 10000 = 2013 AND currency_id <> 'USD' AND status = 'Cancelado'
