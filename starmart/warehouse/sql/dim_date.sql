SELECT strftime(d, '%Y%m%d')::INT AS date_id, d AS full_date, year(d)::INT AS year,
    ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
        'Noviembre', 'Diciembre'][month(d)] AS month_name,
    month(d)::INT AS month_number, quarter(d)::INT AS quarter,
    ['1er Trimestre', '2do Trimestre', '3er Trimestre', '4to Trimestre'][quarter(d)] AS quarter_name,
    if(month(d) <= 6, '1er Semestre', '2do Semestre') AS semester_name, day(d)::INT AS day_number,
    ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(d)] AS day_name
FROM (SELECT unnest(generate_series(DATE '2011-01-01', DATE '2014-12-31', INTERVAL 1 DAY))::DATE AS d)
