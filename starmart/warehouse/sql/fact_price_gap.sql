SELECT product_id, seller_id, order_id, date_id, list_price, net_price, quantity, unit_gap, total_gap
FROM price_gap_lines
