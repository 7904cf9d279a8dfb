-- The rows that break no rule themselves and whose parents were loaded, one generation at a time.
WITH sound AS (
    SELECT *
    FROM checked_rows ANTI JOIN check_primary_keys USING (table_name, key_text)
    WHERE missing IS NULL AND coalesce(list_count(list_concat(too_long, overflow)), 0) = 0
), roots AS (
    SELECT * FROM sound
    WHERE table_name IN ('dim_country', 'dim_territory', 'dim_currency', 'dim_product', 'dim_date')
), under_roots AS (
    SELECT * FROM sound
    WHERE (country_id IS NULL OR country_id IN (SELECT key_text FROM roots WHERE table_name = 'dim_country'))
        AND (territory_id IS NULL
            OR territory_id::VARCHAR IN (SELECT key_text FROM roots WHERE table_name = 'dim_territory'))
        AND (currency_id IS NULL
            OR currency_id IN (SELECT key_text FROM roots WHERE table_name = 'dim_currency'))
        AND (product_id IS NULL
            OR product_id::VARCHAR IN (SELECT key_text FROM roots WHERE table_name = 'dim_product'))
        AND (date_id IS NULL OR date_id::VARCHAR IN (SELECT key_text FROM roots WHERE table_name = 'dim_date'))
), under_states AS (
    SELECT * FROM under_roots
    WHERE state_id IS NULL
        OR state_id::VARCHAR IN (SELECT key_text FROM under_roots WHERE table_name = 'dim_state')
), under_cities AS (
    SELECT * FROM under_states
    WHERE city_id IS NULL
        OR city_id::VARCHAR IN (SELECT key_text FROM under_states WHERE table_name = 'dim_city')
), under_sellers AS (
    SELECT * FROM under_cities
    WHERE seller_id IS NULL
        OR seller_id::VARCHAR IN (SELECT key_text FROM under_cities WHERE table_name = 'dim_seller')
)
SELECT * FROM under_sellers
WHERE order_id IS NULL
    OR order_id::VARCHAR IN (SELECT key_text FROM under_sellers WHERE table_name = 'dim_order')
