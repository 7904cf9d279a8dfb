SELECT product_id, seller_id, order_id, min(date_id) AS date_id, min(list_price) AS list_price,
    count(*) AS line_count, sum(f.quantity)::BIGINT AS quantity, sum(total_gap) AS total_gap,
    sum(net_price::DECIMAL(22, 2) * f.quantity) / nullif(sum(f.quantity) FILTER (net_price IS NOT NULL), 0)
        AS weighted_net_price
FROM fact_price_gap f
GROUP BY product_id, seller_id, order_id
