WITH roles AS (
    SELECT *, unnest(['seller', 'date', 'order', 'order_seller', 'order_date']) AS role_name
    FROM (SELECT unnest(['fact_price_gap', 'fact_currency_sales', 'fact_orders']) AS fact_name)
    UNION ALL SELECT 'fact_price_gap', 'product'
    UNION ALL SELECT 'fact_currency_sales', 'currency'
), role_keys AS (
    SELECT f.table_name AS fact_name, f.seller_id::VARCHAR AS seller, f.date_id::VARCHAR AS date,
        f.order_id::VARCHAR AS "order", o.seller_id::VARCHAR AS order_seller,
        o.date_id::VARCHAR AS order_date, f.product_id::VARCHAR AS product, f.currency_id AS currency
    FROM checked_rows f LEFT JOIN dim_order o USING (order_id)
    WHERE f.table_name LIKE 'fact%'
), routed AS (
    SELECT fact_name, role_name,
        CASE
            WHEN key_text IS NULL THEN 'unknown'
            WHEN table_name = 'dim_seller' AND key_text = '-1' THEN 'default'
            ELSE 'known'
        END AS route
    FROM role_keys UNPIVOT INCLUDE NULLS (value FOR role_name IN (COLUMNS(* EXCLUDE fact_name)))
    LEFT JOIN (SELECT DISTINCT table_name, key_text FROM checked_rows)
        ON table_name = 'dim_' || replace(role_name, 'order_', '') AND key_text = value
)
SELECT fact_name, role_name, count(*) FILTER (route = 'known') AS known_rows,
    count(*) FILTER (route = 'default') AS default_rows, count(*) FILTER (route = 'unknown') AS unknown_rows
FROM roles LEFT JOIN routed USING (fact_name, role_name)
GROUP BY ALL
