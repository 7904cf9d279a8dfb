-- Frequent sets grow one product at a time, each carrying the orders that contain it.
WITH RECURSIVE baskets AS (
    SELECT count(DISTINCT order_id) AS total, greatest(20, ceil(count(DISTINCT order_id) / 200)) AS needed
    FROM order_line
), products AS (
    SELECT product_id, list(DISTINCT order_id) AS orders
    FROM order_line
    GROUP BY ALL
    HAVING count(DISTINCT order_id) >= (SELECT needed FROM baskets)
), found (ids, orders) AS (
    SELECT [product_id], orders FROM products
    UNION ALL
    SELECT list_append(ids, product_id), list(order_id)
    FROM (SELECT ids, unnest(orders) AS order_id FROM found)
    JOIN (SELECT product_id, unnest(orders) AS order_id FROM products) USING (order_id)
    WHERE product_id > ids[-1]
    GROUP BY ids, product_id
    HAVING count(*) >= (SELECT needed FROM baskets)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, len(orders) AS order_count,
    len(orders) / (SELECT total FROM baskets) AS support
FROM found
WHERE len(ids) >= 2
