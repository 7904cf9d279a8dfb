SELECT l.*, coalesce(to_currency, 'USD') AS currency_id,
    try_cast(coalesce(average_rate, 1) AS DECIMAL(10, 4)) AS rate,
    (net_price::DECIMAL(19, 2) * quantity * rate)::DECIMAL(32, 6) AS amount
FROM netted_lines l LEFT JOIN currency_rate USING (rate_id)
WHERE seller_id IS NOT NULL
