WITH members (attribute_name, member_key, name, on_miss) AS (
    SELECT 'state', name, name, NULL FROM dim_state
    UNION ALL SELECT 'country', name, name, name FROM dim_country
    UNION ALL SELECT 'currency', name, name, name FROM dim_currency
    UNION ALL SELECT 'product', number, name, 'Producto desconocido' FROM dim_product
)
SELECT attribute_name, member_key, coalesce(entry_text, on_miss) AS caption, count(*) AS row_count
FROM members LEFT JOIN code_list ON list_name = attribute_name || '_caption' AND entry_code = name
WHERE member_key IS NOT NULL
GROUP BY ALL
