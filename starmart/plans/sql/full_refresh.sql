WITH built AS (
    SELECT table_name, count(*) AS n FROM checked_rows GROUP BY ALL
), loaded AS (
    SELECT table_name, count(*) AS n, sum(amount) AS amount_loaded FROM loaded_rows GROUP BY ALL
)
SELECT table_name, coalesce(built.n, 0) AS rows_built, rows_built - coalesce(loaded.n, 0) AS rows_rejected,
    coalesce(loaded.n, 0) AS rows_loaded, amount_loaded
FROM warehouse_table_names LEFT JOIN built USING (table_name) LEFT JOIN loaded USING (table_name)
