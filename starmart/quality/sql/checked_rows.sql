-- Every built row with its keys, its amount, the first required value it lacks, and the columns that misfit.
SELECT 'dim_country' AS table_name, country_id AS key_text, if(name IS NULL, 'name', NULL) AS missing,
    [if(length(country_id) > 3, 'country_id', NULL), if(length(name) > 50, 'name', NULL)] AS too_long
FROM dim_country
UNION ALL BY NAME
SELECT 'dim_state' AS table_name, state_id::VARCHAR AS key_text, country_id,
    CASE WHEN state_code IS NULL THEN 'state_code' WHEN name IS NULL THEN 'name' END AS missing,
    [if(length(state_code) > 3, 'state_code', NULL), if(length(name) > 50, 'name', NULL),
        if(length(country_id) > 3, 'country_id', NULL)] AS too_long
FROM dim_state
UNION ALL BY NAME
SELECT 'dim_city' AS table_name, city_id::VARCHAR AS key_text, state_id,
    CASE WHEN name IS NULL THEN 'name' WHEN postal_code IS NULL THEN 'postal_code' END AS missing,
    [if(length(name) > 30, 'name', NULL), if(length(postal_code) > 15, 'postal_code', NULL)] AS too_long
FROM dim_city
UNION ALL BY NAME
SELECT 'dim_territory' AS table_name, territory_id::VARCHAR AS key_text, if(name IS NULL, 'name', NULL) AS missing,
    [if(length(name) > 100, 'name', NULL), if(length(group_name) > 50, 'group_name', NULL),
        if(length(country) > 50, 'country', NULL)] AS too_long
FROM dim_territory
UNION ALL BY NAME
SELECT 'dim_currency' AS table_name, currency_id AS key_text,
    [if(length(currency_id) > 3, 'currency_id', NULL), if(length(name) > 50, 'name', NULL)] AS too_long
FROM dim_currency
UNION ALL BY NAME
SELECT 'dim_product' AS table_name, product_id::VARCHAR AS key_text,
    [if(length(name) > 100, 'name', NULL), if(length(number) > 50, 'number', NULL),
        if(length(size) > 50, 'size', NULL)] AS too_long
FROM dim_product
UNION ALL BY NAME
SELECT 'dim_date' AS table_name, date_id::VARCHAR AS key_text FROM dim_date
UNION ALL BY NAME
SELECT 'dim_seller' AS table_name, seller_id::VARCHAR AS key_text, city_id, territory_id,
    [if(length(full_name) > 101, 'full_name', NULL)] AS too_long,
    [if(commission IS NULL, 'commission', NULL)] AS overflow
FROM dim_seller
UNION ALL BY NAME
SELECT 'dim_order' AS table_name, o.order_id::VARCHAR AS key_text, o.seller_id, date_id,
    [if(total_paid IS NULL AND total_due IS NOT NULL, 'total_paid', NULL)] AS overflow
FROM dim_order o LEFT JOIN order_header USING (order_id)
UNION ALL BY NAME
SELECT 'fact_orders' AS table_name, o.order_id::VARCHAR AS key_text, o.order_id, o.seller_id, date_id,
    order_total::DECIMAL(38, 6) AS amount,
    [if(order_total IS NULL AND total_due IS NOT NULL, 'order_total', NULL)] AS overflow
FROM fact_orders o LEFT JOIN order_header USING (order_id)
UNION ALL BY NAME
SELECT 'fact_price_gap' AS table_name, concat(product_id, '|', seller_id, '|', order_id) AS key_text,
    product_id, seller_id, order_id, date_id, total_gap::DECIMAL(38, 6) AS amount,
    [if(list_price IS NULL, 'list_price', NULL),
        if(net_price IS NULL AND wide_net_price IS NOT NULL, 'net_price', NULL)] AS overflow
FROM price_gap_lines
UNION ALL BY NAME
SELECT 'fact_currency_sales' AS table_name, order_id, currency_id, seller_id, date_id,
    amount::DECIMAL(38, 6) AS amount, [if(length(currency_id) > 3, 'currency_id', NULL)] AS too_long,
    [if(net_price IS NULL AND wide_net_price IS NOT NULL, 'net_price', NULL),
        if(rate IS NULL, 'rate', NULL)] AS overflow
FROM currency_sale_lines
