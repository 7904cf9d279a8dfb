SELECT channel, coalesce(month_name, 'Unknown') AS month_name, month_number,
    count(*) FILTER (status = 'En proceso') AS in_process, count(*) FILTER (status = 'Aprobado') AS approved,
    count(*) FILTER (status = 'En espera') AS on_hold, count(*) FILTER (status = 'Rechazado') AS rejected,
    count(*) FILTER (status = 'Enviado') AS shipped, count(*) FILTER (status = 'Cancelado') AS cancelled,
    count(*) FILTER (status = 'Desconocido') AS other_status, count(*) AS real_orders
FROM described_orders
WHERE order_id >= 0
GROUP BY ALL
