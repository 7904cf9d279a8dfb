WITH cells AS (
    SELECT (2 - bit_count(grouping(year, seller_id)))::INT AS depth, year, seller_id, status,
        count(*) FILTER (order_id >= 0) AS real_orders, sum(order_total) AS order_value
    FROM described_orders
    GROUP BY status, ROLLUP (year, seller_id)
)
SELECT *, real_orders / nullif(sum(real_orders) OVER statuses, 0) AS order_share,
    order_value / nullif(sum(order_value) OVER statuses, 0) AS value_share
FROM cells
WINDOW statuses AS (PARTITION BY depth, year, seller_id)
