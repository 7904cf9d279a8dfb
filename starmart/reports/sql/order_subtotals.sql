SELECT grouping(year) = 1 AS all_years, grouping(status) = 1 AS all_statuses,
    grouping(channel) = 1 AS all_channels, year, status, channel, count(*) AS order_rows,
    count(*) FILTER (order_id >= 0) AS real_orders, sum(order_total) AS order_value
FROM described_orders
GROUP BY CUBE (year, status, channel)
