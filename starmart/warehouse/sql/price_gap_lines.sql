SELECT *, try_cast(round(wide_list_price, 2) AS DECIMAL(10, 2)) AS list_price,
    (list_price - net_price)::DECIMAL(11, 2) AS unit_gap,
    (unit_gap::DECIMAL(22, 2) * quantity)::DECIMAL(22, 2) AS total_gap
FROM listed_lines
WHERE seller_id IS NOT NULL AND has_product AND wide_list_price > 0
