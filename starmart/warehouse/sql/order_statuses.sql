-- Each status code with its label and the date of its placeholder order.
SELECT *
FROM (
    VALUES (1, 'En proceso', 20110101), (2, 'Aprobado', 20120101), (3, 'En espera', 20130101),
        (4, 'Rechazado', 20140101), (5, 'Enviado', 20110101), (6, 'Cancelado', 20120101)
) AS statuses (code, label, placeholder_date_id)
