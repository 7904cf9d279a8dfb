WITH pairs (table_name, key_column, attribute_column, key_text, value) AS (
    SELECT 'dim_seller', 'seller_id', 'city_id', seller_id::VARCHAR, city_id::VARCHAR FROM dim_seller
    UNION ALL SELECT 'dim_city', 'name', 'state_id', name, state_id::VARCHAR FROM dim_city
    UNION ALL SELECT 'dim_state', 'name', 'country_id', name, country_id FROM dim_state
    UNION ALL SELECT 'dim_territory', 'name', 'country', name, country FROM dim_territory
    UNION ALL SELECT 'dim_product', 'number', 'name', number, name FROM dim_product
    UNION ALL SELECT 'dim_date', 'month_name', 'month_number', month_name, month_number::VARCHAR FROM dim_date
)
SELECT table_name, key_column, attribute_column, key_text, count(DISTINCT [value]) AS value_count,
    count(*) AS row_count
FROM pairs
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING value_count > 1
