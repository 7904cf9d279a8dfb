WITH medians AS (
    SELECT product_id, count(*) AS product_lines,
        list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM order_line
    WHERE unit_price > 0
    GROUP BY ALL
)
SELECT line_id, product_id, unit_price, median_price, product_lines,
    if(unit_price > median_price, 'high', 'low') AS direction
FROM order_line JOIN medians USING (product_id)
WHERE unit_price > 0 AND product_lines >= 5 AND (unit_price > 5 * median_price OR 5 * unit_price < median_price)
