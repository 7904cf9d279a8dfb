WITH sales AS (
    SELECT currency_id, year, month_number, sum(amount) AS amount
    FROM fact_currency_sales JOIN dim_date USING (date_id)
    GROUP BY ALL
), grid AS (
    SELECT currency_id, (2011 + step // 12)::INT AS year, (1 + step % 12)::INT AS month_number
    FROM (SELECT DISTINCT currency_id, unnest(range(48)) AS step FROM sales)
)
SELECT grid.*, coalesce(amount, 0) AS month_sales,
    sum(month_sales) OVER (PARTITION BY currency_id, year ORDER BY month_number) AS year_to_date,
    lag(month_sales) OVER (PARTITION BY currency_id, month_number ORDER BY year) AS prior_year_sales,
    (month_sales - prior_year_sales) / nullif(prior_year_sales, 0) AS growth
FROM grid LEFT JOIN sales USING (currency_id, year, month_number)
