-- The three facts, one above the other.
SELECT order_id, seller_id, date_id, 1 AS gap_line, total_gap FROM fact_price_gap
UNION ALL BY NAME
SELECT order_id, seller_id, date_id, 1 AS currency_line, currency_id, quantity, rate, amount
FROM fact_currency_sales
UNION ALL BY NAME
SELECT *, if(order_id >= 0, 1, NULL) AS real_order FROM fact_orders
