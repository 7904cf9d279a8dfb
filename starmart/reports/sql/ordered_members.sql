-- English has no collation rules of its own, so it sorts in the Unicode root order.
SELECT 'order_id' AS attribute_name, order_id::VARCHAR AS member_text,
    row_number() OVER (ORDER BY order_id) AS ordinal
FROM dim_order
UNION ALL
SELECT DISTINCT 'month_name', month_name, month_number FROM dim_date
UNION ALL
SELECT 'product_name', name, row_number() OVER (ORDER BY icu_sort_key(lower(name), 'en'), name)
FROM (SELECT DISTINCT name FROM dim_product WHERE name IS NOT NULL)
