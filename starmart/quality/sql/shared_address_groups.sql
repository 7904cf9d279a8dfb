WITH RECURSIVE residents AS (
    SELECT entity_id, min(entity_id) OVER (PARTITION BY address_id) AS lowest FROM entity_address
), neighbours (one, other) AS (
    SELECT entity_id, lowest FROM residents UNION SELECT lowest, entity_id FROM residents
), reached (entity_id, origin) AS (
    SELECT entity_id, entity_id FROM entity_address
    UNION
    SELECT other, origin FROM reached JOIN neighbours ON one = entity_id WHERE origin < other
), labelled AS (
    SELECT entity_id, min(origin) AS group_id FROM reached GROUP BY ALL
)
SELECT entity_id, group_id, count(*) OVER same_group AS group_size,
    count(*) FILTER (is_employee) OVER same_group AS group_employees
FROM labelled LEFT JOIN person USING (entity_id)
WINDOW same_group AS (PARTITION BY group_id)
