SELECT state_id, rtrim(state_code, ' ') AS state_code, state_name AS name, country_code AS country_id
FROM state_province
UNION ALL
SELECT -1, 'XXX', 'Sin estado asignado', '-1'
