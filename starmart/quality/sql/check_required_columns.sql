SELECT 'dim_country' AS table_name, 'name' AS column_name, count(*) AS row_count,
    count(*) - count(name) AS null_rows
FROM dim_country
UNION ALL SELECT 'dim_territory', 'name', count(*), count(*) - count(name) FROM dim_territory
UNION ALL SELECT 'dim_state', 'state_code', count(*), count(*) - count(state_code) FROM dim_state
UNION ALL SELECT 'dim_state', 'name', count(*), count(*) - count(name) FROM dim_state
UNION ALL SELECT 'dim_city', 'name', count(*), count(*) - count(name) FROM dim_city
UNION ALL SELECT 'dim_city', 'postal_code', count(*), count(*) - count(postal_code) FROM dim_city
UNION ALL SELECT 'dim_date', 'full_date', count(*), count(*) - count(full_date) FROM dim_date
UNION ALL SELECT 'dim_date', 'year', count(*), count(*) - count(year) FROM dim_date
UNION ALL SELECT 'dim_date', 'month_name', count(*), count(*) - count(month_name) FROM dim_date
UNION ALL SELECT 'dim_date', 'month_number', count(*), count(*) - count(month_number) FROM dim_date
UNION ALL SELECT 'dim_date', 'quarter', count(*), count(*) - count(quarter) FROM dim_date
UNION ALL SELECT 'dim_date', 'day_number', count(*), count(*) - count(day_number) FROM dim_date
