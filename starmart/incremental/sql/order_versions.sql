-- Each order's header and distinct changes, numbered in the order in which they happened.
SELECT order_id, is_change, changed_at, if(change_kind = 'D', NULL, coalesce(label, 'Desconocido')) AS status,
    try_cast(round(total_due, 2) AS DECIMAL(10, 2)) AS total_paid,
    row_number() OVER (PARTITION BY order_id ORDER BY is_change, changed_at, change_id) AS version
FROM (
    SELECT *, false AS is_change, recorded_at AS changed_at FROM order_header
    UNION BY NAME
    SELECT *, true AS is_change FROM order_change
) v
LEFT JOIN order_statuses ON code = v.status
