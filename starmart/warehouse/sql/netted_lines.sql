-- Every line with its header, if it has one, and its price after discount.
SELECT l.*, h.order_date, h.seller_id, h.rate_id, strftime(h.order_date, '%Y%m%d')::INT AS date_id,
    round(round(unit_price::DECIMAL(25, 4) * (1.0 - discount), 4), 2) AS wide_net_price,
    try_cast(wide_net_price AS DECIMAL(10, 2)) AS net_price
FROM order_line l LEFT JOIN order_header h USING (order_id)
