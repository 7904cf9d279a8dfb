SELECT
    CASE grouping(production_type, color, size)
        WHEN 3 THEN 'type' WHEN 5 THEN 'color' WHEN 6 THEN 'size' WHEN 1 THEN 'type_color' ELSE 'all'
    END AS set_name,
    production_type, color, size, count(*) AS line_count, sum(quantity)::BIGINT AS units,
    sum(total_gap) AS total_gap, sum(total_gap) / count(*) AS average_total_gap
FROM described_gaps
GROUP BY GROUPING SETS ((production_type), (color), (size), (production_type, color), ())
HAVING count(*) > 0
