SELECT seller_id, date_id // 100 AS month_id, count(gap_line) AS gap_lines, sum(total_gap) AS total_gap,
    count(currency_line) AS currency_lines, sum(amount) AS currency_sales, count(real_order) AS real_orders,
    sum(order_total) AS order_value
FROM stacked_facts
GROUP BY ALL
