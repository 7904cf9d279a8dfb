SELECT year, production_type, count(DISTINCT (product_id, date_id // 100)) AS aggregate_rows,
    count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(total_gap) AS total_gap,
    sum(total_gap) / count(*) AS average_total_gap
FROM described_gaps
GROUP BY ALL
