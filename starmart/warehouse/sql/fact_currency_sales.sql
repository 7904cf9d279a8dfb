SELECT order_id, currency_id, seller_id, date_id, quantity, net_price, rate, amount FROM currency_sale_lines
