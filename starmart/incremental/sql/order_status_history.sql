WITH starts AS (
    SELECT * FROM order_versions
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY version)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY order_id ORDER BY version) AS valid_to FROM starts
)
SELECT order_id, (row_number() OVER (PARTITION BY order_id ORDER BY version))::INT AS period_no, status,
    changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE status IS NOT NULL
