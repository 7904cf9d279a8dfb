SELECT entry_code AS country_id, entry_text AS name FROM code_list WHERE list_name = 'country'
UNION ALL
SELECT '-1', 'Sin país asignado'
