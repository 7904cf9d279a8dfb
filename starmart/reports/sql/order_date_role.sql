SELECT year AS order_year, coalesce(quarter_name, 'Unknown') AS order_quarter, channel,
    sum(total_gap) AS total_gap, sum(amount) AS currency_sales, sum(order_total) AS order_value
FROM stacked_facts JOIN dim_order o USING (order_id) LEFT JOIN dim_date d ON d.date_id = o.date_id
GROUP BY ALL
