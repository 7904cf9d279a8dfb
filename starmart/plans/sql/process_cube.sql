WITH measures (fact_name, measure_name) AS (
    SELECT 'fact_price_gap',
        unnest(['row_count', 'list_price', 'net_price', 'quantity', 'unit_gap', 'total_gap'])
    UNION ALL
    SELECT 'fact_orders', unnest(['row_count', 'order_total', 'real_order'])
    UNION ALL
    SELECT 'fact_currency_sales',
        unnest(['row_count', 'quantity', 'net_price', 'rate', 'amount', 'local_amount', 'foreign_amount'])
), totals AS (
    UNPIVOT (
        SELECT fact_name, count(*)::DECIMAL(38, 6) AS row_count,
            sum(COLUMNS(* EXCLUDE fact_name))::DECIMAL(38, 6)
        FROM loaded_facts
        GROUP BY fact_name
    ) ON COLUMNS(* EXCLUDE fact_name) INTO NAME measure_name VALUE total
)
SELECT fact_name, measure_name, coalesce(total, if(measure_name = 'row_count', 0, NULL)) AS total
FROM measures LEFT JOIN totals USING (fact_name, measure_name)
