SELECT date_id, currency_id, count(*) AS line_count, sum(quantity)::BIGINT AS units,
    sum(amount) AS currency_sales
FROM fact_currency_sales
GROUP BY ALL
