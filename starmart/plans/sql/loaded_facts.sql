-- The rows of the three facts that a full refresh loads, one above the other.
SELECT 'fact_price_gap' AS fact_name, * FROM fact_price_gap
WHERE concat(product_id, '|', seller_id, '|', order_id)
    IN (SELECT key_text FROM loaded_rows WHERE table_name = 'fact_price_gap')
UNION ALL BY NAME
SELECT 'fact_orders' AS fact_name, *, (order_id >= 0)::INT AS real_order FROM fact_orders
WHERE order_id IN (SELECT order_id FROM loaded_rows WHERE table_name = 'fact_orders')
UNION ALL BY NAME
SELECT 'fact_currency_sales' AS fact_name, order_id, date_id, quantity, net_price, rate, amount,
    if(currency_id = 'USD', amount, NULL) AS local_amount, if(currency_id <> 'USD', amount, NULL) AS foreign_amount
FROM currency_sale_lines
WHERE order_id IN (SELECT order_id FROM loaded_rows WHERE table_name = 'fact_currency_sales')
    AND (net_price IS NOT NULL OR wide_net_price IS NULL)
