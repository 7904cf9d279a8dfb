SELECT line_id, order_id, product_id, seller_id, list_price, net_price, total_gap
FROM price_gap_lines
WHERE list_price > 0 AND 2 * net_price <= list_price
