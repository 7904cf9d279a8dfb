SELECT product_id, year, name AS product_name, count(*) AS line_count, sum(list_price) AS list_price_sum,
    sum(net_price) AS net_price_sum, sum(unit_gap) AS unit_gap_sum, sum(quantity)::BIGINT AS units,
    sum(total_gap) AS total_gap, sum(total_gap) / count(*) AS average_total_gap
FROM described_gaps
GROUP BY ALL
