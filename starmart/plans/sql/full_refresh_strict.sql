WITH missing AS (
    SELECT table_name, list(column_name || '=' || missing_value) AS keys FROM check_foreign_keys GROUP BY ALL
), audit AS (
    SELECT t.table_name, count(r.table_name) AS rows_built, count(k.key_text) AS key_rows,
        count(*) FILTER (list_has_any(missing.keys, [
            'country_id=' || country_id, 'state_id=' || state_id, 'city_id=' || city_id,
            'territory_id=' || territory_id, 'seller_id=' || seller_id, 'date_id=' || date_id,
            'order_id=' || order_id, 'product_id=' || product_id, 'currency_id=' || currency_id
        ])) AS orphan_rows,
        count(r.missing) AS incomplete_rows,
        count(*) FILTER (list_count(list_concat(too_long, overflow)) > 0) AS misfit_rows
    FROM warehouse_table_names t
    LEFT JOIN checked_rows r ON r.table_name = t.table_name
    LEFT JOIN check_primary_keys k ON k.table_name = t.table_name AND k.key_text = r.key_text
    LEFT JOIN missing ON missing.table_name = t.table_name
    GROUP BY ALL
)
SELECT *, (SELECT sum(key_rows + orphan_rows + incomplete_rows + misfit_rows) = 0 FROM audit) AS published,
    if((SELECT sum(key_rows + orphan_rows + incomplete_rows + misfit_rows) = 0 FROM audit), rows_built, 0)
        AS rows_stored
FROM audit
