SELECT currency_id, year, name AS currency_name, count(*) AS line_count, sum(quantity)::BIGINT AS units,
    sum(net_price) AS net_price_sum, sum(rate) AS rate_sum, sum(amount) AS currency_sales,
    sum(amount) FILTER (currency_id = 'USD') AS local_sales,
    sum(amount) FILTER (currency_id <> 'USD') AS foreign_sales, sum(rate) / count(*) AS average_rate
FROM fact_currency_sales LEFT JOIN dim_currency USING (currency_id) LEFT JOIN dim_date USING (date_id)
GROUP BY ALL
