SELECT 1 AS cell_no, order_id, seller_id, date_id, product_id, NULL::VARCHAR AS currency_id, quantity,
    total_gap::DECIMAL(38, 6) AS measure_value
FROM described_gaps
WHERE color = 'Rojo' AND year = 2013
UNION ALL
SELECT 2, order_id, seller_id, date_id, NULL, currency_id, quantity, amount
FROM fact_currency_sales ANTI JOIN dim_currency USING (currency_id)
WHERE date_id // 10000 IN (2012, 2014)
UNION ALL
SELECT 3, order_id, o.seller_id, date_id, NULL, NULL, NULL, order_total
FROM described_orders o ANTI JOIN dim_seller s ON s.seller_id = order_seller_id
WHERE status = 'Cancelado'
UNION ALL
SELECT 4, order_id, seller_id, date_id, NULL, NULL, NULL, order_total
FROM described_orders JOIN seller_snowflake USING (seller_id)
WHERE territory_group = 'No definido' AND year = 2011
