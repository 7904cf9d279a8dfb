SELECT year(order_date)::INT AS order_year,
    CASE
        WHEN order_date IS NULL THEN 'no_order'
        WHEN seller_id IS NULL THEN 'no_seller'
        WHEN NOT has_product THEN 'no_product'
        WHEN wide_list_price > 0 THEN 'in_both'
        ELSE 'no_list_price'
    END AS outcome,
    count(*) AS line_count, sum(quantity)::BIGINT AS units
FROM listed_lines
GROUP BY ALL
