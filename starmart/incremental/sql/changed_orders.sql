-- The order dimension after the whole feed.
SELECT order_id, seller_id, strftime(order_date, '%Y%m%d')::INT AS date_id,
    coalesce(label, 'Desconocido') AS status, if(is_online, 'Internet', 'Presencial') AS channel,
    try_cast(round(total_due, 2) AS DECIMAL(10, 2)) AS total_paid
FROM changed_headers LEFT JOIN order_statuses ON code = status
UNION ALL
SELECT * FROM dim_order WHERE order_id < 0
