SELECT (3 - bit_count(grouping(territory_group, territory_country, territory_name)))::INT AS depth,
    territory_group, territory_country, territory_name, count(*) AS line_count, sum(quantity)::BIGINT AS units,
    sum(amount) FILTER (currency_id = 'USD') AS local_sales,
    sum(amount) FILTER (currency_id <> 'USD') AS foreign_sales
FROM fact_currency_sales LEFT JOIN seller_snowflake USING (seller_id)
GROUP BY ROLLUP (territory_group, territory_country, territory_name)
HAVING count(*) > 0
