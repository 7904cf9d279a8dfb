SELECT h.seller_id, coalesce(to_currency, 'USD') AS currency_id, count(*) AS line_count,
    sum(net_price::DECIMAL(19, 2) * quantity * try_cast(coalesce(average_rate, 1) AS DECIMAL(10, 4)))
        AS currency_sales
FROM netted_lines JOIN changed_headers h USING (order_id) LEFT JOIN currency_rate r ON r.rate_id = h.rate_id
WHERE h.seller_id IS NOT NULL
GROUP BY ALL
