WITH lines AS (
    SELECT order_id, count(*) AS lines, sum(net_price::DECIMAL(22, 2) * quantity) AS line_total
    FROM netted_lines
    GROUP BY ALL
)
SELECT order_id,
    CASE
        WHEN h.order_id IS NULL THEN 'no_header'
        WHEN l.order_id IS NULL THEN 'no_lines'
        WHEN total_due IS NULL THEN 'no_total'
        WHEN total_due < line_total THEN 'below_lines'
    END AS problem,
    coalesce(l.lines, 0) AS line_count, line_total, total_due
FROM order_header h FULL JOIN lines l USING (order_id)
WHERE problem IS NOT NULL
