WITH quotes AS (
    SELECT to_currency AS reporting_currency, strftime(rate_date, '%Y%m%d')::INT AS date_id,
        arg_max(average_rate, rate_id) AS quote
    FROM currency_rate SEMI JOIN dim_currency ON currency_id = to_currency
    WHERE average_rate > 0 AND average_rate < 1000000
    GROUP BY ALL
), restated AS (
    SELECT reporting_currency, date_id, currency_id, quantity::DECIMAL(20, 0) * net_price AS value
    FROM fact_currency_sales, (SELECT reporting_currency FROM quotes UNION SELECT 'USD')
    WHERE net_price IS NOT NULL
), converted AS (
    SELECT r.*, value * if(r.reporting_currency = 'USD', 1, quote) AS sales
    FROM restated r ASOF LEFT JOIN quotes q ON q.reporting_currency = r.reporting_currency AND q.date_id <= r.date_id
)
SELECT reporting_currency, date_id // 100 AS month_id, count(sales) AS converted_lines,
    count(*) - count(sales) AS unconverted_lines,
    coalesce(sum(sales) FILTER (currency_id = 'USD'), 0) AS local_sales,
    coalesce(sum(sales) FILTER (currency_id <> 'USD'), 0) AS foreign_sales,
    foreign_sales::DOUBLE / nullif(local_sales + foreign_sales, 0)::DOUBLE AS foreign_share
FROM converted
GROUP BY reporting_currency, month_id
