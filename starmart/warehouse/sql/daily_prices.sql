SELECT product_id, start_date, max(list_price) AS list_price FROM price_history GROUP BY ALL
