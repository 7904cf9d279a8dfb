SELECT address_id AS city_id, city AS name, postal_code, state_id
FROM entity_address JOIN person USING (entity_id) JOIN address USING (address_id)
WHERE is_employee
UNION ALL
SELECT -1, 'Sin ciudad asignada', '00000', -1
