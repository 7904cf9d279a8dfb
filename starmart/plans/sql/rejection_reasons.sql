-- A row's own values are judged first, then its key, then its parents in the order of its columns.
-- A line is judged by its order and not by that order's seller and date.
WITH parents AS (
    SELECT table_name || ':' || key_text AS name FROM loaded_rows WHERE table_name LIKE 'dim%'
), judged AS (
    SELECT r.table_name,
        coalesce(
            'null.' || missing, 'too_long.' || list_any_value(too_long), 'overflow.' || list_any_value(overflow),
            if(k.key_text IS NULL, NULL, 'broken_key.primary'),
            'orphan.' || CASE
                WHEN 'dim_country:' || country_id NOT IN (FROM parents) THEN 'country_id'
                WHEN 'dim_state:' || state_id NOT IN (FROM parents) THEN 'state_id'
                WHEN 'dim_city:' || city_id NOT IN (FROM parents) THEN 'city_id'
                WHEN 'dim_territory:' || territory_id NOT IN (FROM parents) THEN 'territory_id'
                WHEN 'dim_product:' || product_id NOT IN (FROM parents) THEN 'product_id'
                WHEN 'dim_order:' || order_id NOT IN (FROM parents) THEN 'order_id'
                WHEN 'dim_currency:' || currency_id NOT IN (FROM parents) THEN 'currency_id'
                WHEN 'dim_seller:' || seller_id NOT IN (FROM parents) THEN 'seller_id'
                WHEN 'dim_date:' || date_id NOT IN (FROM parents) THEN 'date_id'
            END
        ) AS reason
    FROM checked_rows r LEFT JOIN check_primary_keys k ON k.table_name = r.table_name AND k.key_text = r.key_text
)
SELECT *, count(*) AS rows_rejected FROM judged WHERE reason IS NOT NULL GROUP BY ALL
