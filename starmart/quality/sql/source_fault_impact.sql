-- Follows every chain of foreign keys from every built row, one step at a time.
WITH RECURSIVE built AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM checked_rows
), links AS (
    SELECT row_no, table_name, key_text, parent, parent_key
    FROM (
        UNPIVOT built ON country_id AS dim_country, state_id::VARCHAR AS dim_state, city_id::VARCHAR AS dim_city,
            territory_id::VARCHAR AS dim_territory, currency_id AS dim_currency, product_id::VARCHAR AS dim_product,
            date_id::VARCHAR AS dim_date, seller_id::VARCHAR AS dim_seller, order_id::VARCHAR AS dim_order
        INTO NAME parent VALUE parent_key
    )
), faulty AS (
    SELECT * FROM (
        SELECT table_name, key_text FROM check_primary_keys
        UNION
        SELECT table_name, key_text FROM built
        WHERE missing IS NOT NULL OR list_count(list_concat(too_long, overflow)) > 0
        UNION
        SELECT l.table_name, l.key_text
        FROM links l ANTI JOIN built b ON b.table_name = parent AND b.key_text = parent_key
    )
    WHERE table_name LIKE 'dim%'
), reached AS (
    SELECT row_no, parent AS table_name, parent_key AS key_text FROM links WHERE links.table_name LIKE 'fact%'
    UNION
    SELECT r.row_no, parent, parent_key FROM reached r JOIN links USING (table_name, key_text)
), blocked AS (
    SELECT r.table_name, r.key_text, b.table_name AS fact, order_id, amount::DECIMAL(38, 2) AS amount,
        count(*) OVER (PARTITION BY row_no) = 1 AS is_sole
    FROM reached r SEMI JOIN faulty USING (table_name, key_text) JOIN built b USING (row_no)
)
SELECT table_name, key_text, count(*) FILTER (fact = 'fact_price_gap') AS gap_lines,
    sum(amount) FILTER (fact = 'fact_price_gap') AS total_gap,
    count(*) FILTER (fact = 'fact_currency_sales') AS currency_lines,
    count(*) FILTER (fact = 'fact_orders' AND order_id >= 0) AS real_orders,
    sum(amount) FILTER (fact = 'fact_orders') AS order_value,
    count(*) FILTER (fact = 'fact_orders' AND order_id >= 0 AND is_sole) AS sole_orders,
    sum(amount) FILTER (fact = 'fact_orders' AND is_sole) AS sole_order_value
FROM faulty LEFT JOIN blocked USING (table_name, key_text)
GROUP BY ALL
