SELECT (3 - bit_count(grouping(home_country, home_state, home_city)))::INT AS depth,
    home_country, home_state, home_city, count(*) AS order_rows, count(*) FILTER (order_id >= 0) AS real_orders,
    sum(order_total) AS order_value
FROM fact_orders LEFT JOIN seller_snowflake USING (seller_id)
GROUP BY ROLLUP (home_country, home_state, home_city)
