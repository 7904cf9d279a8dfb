-- The default question.
WITH described AS (
    SELECT f.*, year AS order_year, territory_group, status
    FROM stacked_facts f
    LEFT JOIN seller_snowflake USING (seller_id)
    JOIN dim_order o USING (order_id)
    LEFT JOIN dim_date d ON d.date_id = o.date_id
), cells AS (
    SELECT grouping(order_year) = 1 AS all_order_year, grouping(territory_group) = 1 AS all_territory_group,
        grouping(status) = 1 AS all_status, order_year, territory_group, status, sum(total_gap) AS total_gap,
        sum(total_gap) / nullif(count(gap_line), 0) AS average_total_gap,
        sum(amount) FILTER (currency_id <> 'USD') AS foreign_sales, sum(order_total) AS order_value,
        count(real_order) AS orders
    FROM described
    GROUP BY ROLLUP (order_year, territory_group, status)
)
SELECT * EXCLUDE orders, orders / nullif(sum(orders) OVER statuses, 0) AS order_share
FROM cells
WINDOW statuses AS (PARTITION BY all_order_year, all_territory_group, all_status, order_year, territory_group)
