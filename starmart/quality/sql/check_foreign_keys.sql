WITH used AS (
    UNPIVOT (SELECT table_name, COLUMNS('_id$')::VARCHAR FROM checked_rows)
    ON COLUMNS('_id$') INTO NAME column_name VALUE missing_value
)
SELECT used.*, count(*) AS row_count
FROM used
ANTI JOIN checked_rows parent
    ON parent.table_name = 'dim_' || replace(column_name, '_id', '') AND parent.key_text = missing_value
GROUP BY ALL
