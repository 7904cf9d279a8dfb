SELECT seller_id, year, count(*) AS line_count,
    sum((list_price - round(unit_price, 2)) * quantity) AS pricing_gap,
    sum((round(unit_price, 2) - net_price) * quantity) AS discount_gap, sum(f.total_gap) AS total_gap
FROM price_gap_lines f LEFT JOIN dim_date USING (date_id)
WHERE f.total_gap IS NOT NULL
GROUP BY ALL
