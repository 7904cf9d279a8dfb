SELECT line_id, product_id, order_date, start_date, history_price AS list_price FROM listed_lines
