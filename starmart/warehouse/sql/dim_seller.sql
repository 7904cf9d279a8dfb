-- The two lists give the Spanish names of job titles and gender codes.
WITH titles (english, spanish) AS (
    VALUES ('Sales Representative', 'Representante de Ventas'),
        ('North American Sales Manager', 'Gerente de Ventas en América del Norte'),
        ('Pacific Sales Manager', 'Gerente de Ventas del Pacífico'),
        ('European Sales Manager', 'Gerente de Ventas de Europa')
), genders (code, spanish) AS (
    VALUES ('M', 'Masculino'), ('F', 'Femenino')
)
SELECT entity_id AS seller_id, first_name || ' ' || last_name AS full_name, address_id AS city_id,
    coalesce(territory_id, -1) AS territory_id, coalesce(t.spanish, 'No aplica') AS job_title,
    if(salaried, 'Asalariado', 'No Asalariado') AS contract_type,
    try_cast(round(coalesce(commission, 0), 2) AS DECIMAL(5, 2)) AS commission,
    rtrim(left(person_type, 2), ' ') AS person_type, coalesce(g.spanish, 'No especificado') AS gender
FROM entity_address JOIN person USING (entity_id) JOIN address USING (address_id)
LEFT JOIN titles t ON t.english = rtrim(job_title, ' ')
LEFT JOIN genders g ON g.code = rtrim(gender, ' ')
WHERE is_seller AND is_employee
UNION ALL
SELECT -1, 'Venta en línea', -1, -1, 'No aplica', 'No Asalariado', 0.00, 'IN', NULL
