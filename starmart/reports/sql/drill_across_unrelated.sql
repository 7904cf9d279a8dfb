WITH cells AS (
    SELECT year, currency_id, sum(amount) AS amount, sum(order_total) AS order_total, sum(total_gap) AS gap
    FROM stacked_facts LEFT JOIN dim_date USING (date_id)
    GROUP BY ALL
)
SELECT year, currency_id, amount AS currency_sales, sum(order_total) OVER (PARTITION BY year) AS order_value,
    sum(gap) OVER (PARTITION BY year) AS total_gap
FROM cells
QUALIFY currency_id IS NOT NULL
