SELECT *, count(*) AS bad_rows
FROM (
    SELECT table_name, unnest(too_long) AS column_name, 'too_long' AS problem FROM checked_rows
    UNION ALL
    SELECT table_name, unnest(overflow), 'overflow' FROM checked_rows
)
WHERE column_name IS NOT NULL
GROUP BY ALL
