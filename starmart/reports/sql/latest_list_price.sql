SELECT product_id, start_date, h.list_price AS history_price, p.list_price AS current_price,
    h.list_price IS DISTINCT FROM p.list_price AS differs
FROM daily_prices h LEFT JOIN product p USING (product_id)
QUALIFY start_date = max(start_date) OVER (PARTITION BY product_id)
