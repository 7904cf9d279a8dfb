-- Each table gets one row that is not counted, so that an empty table lists its columns too.
WITH cells AS (
    SELECT 'order_line' AS table_name, *
    FROM (SELECT 1 AS is_row, COLUMNS(*)::VARCHAR FROM order_line UNION ALL BY NAME SELECT NULL AS is_row)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
    UNION ALL
    SELECT 'order_header' AS table_name, *
    FROM (SELECT 1 AS is_row, COLUMNS(*)::VARCHAR FROM order_header UNION ALL BY NAME SELECT NULL AS is_row)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
    UNION ALL
    SELECT 'product' AS table_name, *
    FROM (SELECT 1 AS is_row, COLUMNS(*)::VARCHAR FROM product UNION ALL BY NAME SELECT NULL AS is_row)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
    UNION ALL
    SELECT 'price_history' AS table_name, *
    FROM (SELECT 1 AS is_row, COLUMNS(*)::VARCHAR FROM price_history UNION ALL BY NAME SELECT NULL AS is_row)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
    UNION ALL
    SELECT 'currency_rate' AS table_name, *
    FROM (SELECT 1 AS is_row, COLUMNS(*)::VARCHAR FROM currency_rate UNION ALL BY NAME SELECT NULL AS is_row)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
    UNION ALL
    SELECT 'person' AS table_name, *
    FROM (SELECT 1 AS is_row, COLUMNS(*)::VARCHAR FROM person UNION ALL BY NAME SELECT NULL AS is_row)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
    UNION ALL
    SELECT 'entity_address' AS table_name, *
    FROM (SELECT 1 AS is_row, COLUMNS(*)::VARCHAR FROM entity_address UNION ALL BY NAME SELECT NULL AS is_row)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
    UNION ALL
    SELECT 'address' AS table_name, *
    FROM (SELECT 1 AS is_row, COLUMNS(*)::VARCHAR FROM address UNION ALL BY NAME SELECT NULL AS is_row)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
    UNION ALL
    SELECT 'territory' AS table_name, *
    FROM (SELECT 1 AS is_row, COLUMNS(*)::VARCHAR FROM territory UNION ALL BY NAME SELECT NULL AS is_row)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
    UNION ALL
    SELECT 'state_province' AS table_name, *
    FROM (SELECT 1 AS is_row, COLUMNS(*)::VARCHAR FROM state_province UNION ALL BY NAME SELECT NULL AS is_row)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
    UNION ALL
    SELECT 'code_list' AS table_name, *
    FROM (SELECT 1 AS is_row, COLUMNS(*)::VARCHAR FROM code_list UNION ALL BY NAME SELECT NULL AS is_row)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
)
SELECT table_name, column_name, count(is_row) AS row_count, count(is_row) - count(value) AS null_count,
    if(data_type = 'VARCHAR', count(*) FILTER (trim(value, ' ') = ''), NULL) AS blank_count,
    if(data_type = 'VARCHAR', max(length(value)), NULL)::INT AS max_length
FROM cells
JOIN (SELECT DISTINCT table_name, column_name, data_type FROM information_schema.columns)
    USING (table_name, column_name)
GROUP BY table_name, column_name, data_type
