SELECT year, territory_country, production_type, count(*) AS line_count, sum(quantity)::BIGINT AS units,
    sum(total_gap) AS total_gap, sum(total_gap) / count(*) AS average_total_gap
FROM described_gaps JOIN seller_snowflake USING (seller_id) JOIN dim_order USING (order_id)
WHERE year IN (2012, 2013) AND color IN ('Negro', 'Rojo')
    AND territory_group IN ('Europa', 'América del Norte') AND status = 'Enviado'
GROUP BY ALL
