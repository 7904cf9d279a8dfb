-- Every line with the unrounded list price of its order date.
SELECT l.*, p.product_id IS NOT NULL AS has_product, d.start_date, d.list_price AS history_price,
    coalesce(d.list_price, p.list_price) AS wide_list_price
FROM netted_lines l
ASOF LEFT JOIN daily_prices d ON d.product_id = l.product_id AND d.start_date <= l.order_date
LEFT JOIN product p ON p.product_id = l.product_id
