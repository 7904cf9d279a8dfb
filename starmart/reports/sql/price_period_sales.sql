WITH changes AS (
    SELECT * FROM daily_prices
    WINDOW by_date AS (PARTITION BY product_id ORDER BY start_date)
    QUALIFY row_number() OVER by_date = 1 OR list_price IS DISTINCT FROM lag(list_price) OVER by_date
), periods AS (
    SELECT product_id, start_date AS valid_from,
        lead(start_date) OVER (PARTITION BY product_id ORDER BY start_date) AS valid_to, list_price
    FROM changes
)
SELECT p.*, count(line_id) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM periods p
LEFT JOIN netted_lines l
    ON l.product_id = p.product_id AND order_date >= valid_from AND order_date < coalesce(valid_to, 'infinity')
GROUP BY ALL
