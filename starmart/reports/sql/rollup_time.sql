SELECT (4 - bit_count(grouping(year, semester_name, quarter_name, month_name)))::INT AS depth,
    year, semester_name, quarter_name, month_name, count(*) AS line_count, sum(quantity)::BIGINT AS units,
    sum(total_gap) AS total_gap, sum(total_gap) / count(*) AS average_total_gap
FROM described_gaps
GROUP BY ROLLUP (year, semester_name, quarter_name, month_name)
HAVING count(*) > 0
