WITH months AS (
    SELECT currency_id, date_id // 100 AS month_id, sum(net_price::DECIMAL(22, 2) * quantity) AS base_sales,
        sum(amount) AS currency_sales
    FROM fact_currency_sales
    WHERE amount IS NOT NULL AND currency_id <> 'USD'
    GROUP BY ALL
), opening AS (
    SELECT to_currency AS currency_id, first(average_rate ORDER BY rate_date, rate_id) AS opening_rate
    FROM currency_rate
    WHERE average_rate IS NOT NULL
    GROUP BY ALL
)
SELECT *, base_sales * opening_rate AS constant_rate_sales,
    currency_sales - base_sales * opening_rate AS rate_effect,
    currency_sales / nullif(base_sales, 0) AS weighted_rate
FROM months LEFT JOIN opening USING (currency_id)
