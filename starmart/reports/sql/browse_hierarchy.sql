WITH shipped AS (
    SELECT f.*, [year::VARCHAR, semester_name, quarter_name, month_name] AS time,
        [territory_group, territory_country, territory_name] AS territory, [home_country, home_state, home_city] AS home
    FROM stacked_facts f
    JOIN dim_order o ON o.order_id = f.order_id AND o.status = 'Enviado'
    LEFT JOIN dim_date d ON d.date_id = f.date_id
    LEFT JOIN seller_snowflake s ON s.seller_id = f.seller_id
), placed AS (
    SELECT *, [coalesce(part, 'Unknown') FOR part IN parts] AS leaf
    FROM (UNPIVOT shipped ON time, territory, home INTO NAME hierarchy_name VALUE parts)
), members AS (
    SELECT hierarchy_name, leaf[:depth] AS path, count(DISTINCT leaf[depth + 1]) AS child_count,
        sum(total_gap) AS total_gap, sum(amount) AS currency_sales, count(real_order) AS real_orders,
        sum(order_total) AS order_value
    FROM placed JOIN range(5) AS depths(depth) ON depth <= len(leaf)
    GROUP BY ALL
)
SELECT c.hierarchy_name, c.path[1] AS level_1, c.path[2] AS level_2, c.path[3] AS level_3, c.path[4] AS level_4,
    c.child_count, c.total_gap, c.currency_sales, c.real_orders, c.order_value,
    c.order_value::DOUBLE / nullif(p.order_value, 0)::DOUBLE AS parent_share
FROM members c
JOIN members p ON p.hierarchy_name = c.hierarchy_name AND len(c.path) > 0 AND p.path = c.path[:len(c.path) - 1]
WHERE CASE c.hierarchy_name
    WHEN 'time' THEN p.path = ['2013', '2do Semestre', '4to Trimestre'][:len(p.path)]
    WHEN 'territory' THEN p.path = ['América del Norte', 'Estados Unidos'][:len(p.path)]
    ELSE len(p.path) <= 1
END
