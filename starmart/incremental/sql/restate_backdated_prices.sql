WITH known_then AS (
    SELECT product_id, start_date, max(list_price) AS list_price
    FROM price_history
    WHERE recorded_at < '2014-01-01'
    GROUP BY ALL
), versions AS (
    SELECT line_id, net_price, quantity,
        coalesce(k.list_price, p.list_price) AS old_price, l.wide_list_price AS new_price,
        (old_price > 0) IS TRUE AS in_old, (new_price > 0) IS TRUE AS in_new,
        if(in_old, try_cast(round(old_price, 2) AS DECIMAL(10, 2)), NULL) AS old_list_price,
        if(in_new, try_cast(round(new_price, 2) AS DECIMAL(10, 2)), NULL) AS new_list_price
    FROM listed_lines l
    JOIN product p ON p.product_id = l.product_id
    ASOF LEFT JOIN known_then k ON k.product_id = l.product_id AND k.start_date <= l.order_date
    WHERE seller_id IS NOT NULL AND order_date < '2014-01-01'
)
SELECT line_id, CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'repriced' END AS change_kind,
    old_list_price, new_list_price,
    ((old_list_price - net_price)::DECIMAL(22, 2) * quantity)::DECIMAL(22, 2) AS old_total_gap,
    ((new_list_price - net_price)::DECIMAL(22, 2) * quantity)::DECIMAL(22, 2) AS new_total_gap
FROM versions
WHERE in_old <> in_new OR old_list_price IS DISTINCT FROM new_list_price
