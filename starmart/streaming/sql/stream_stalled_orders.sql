SELECT change_id, order_id, status AS status_code, changed_at AS stalled_since,
    lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS resumed_at
FROM (SELECT DISTINCT * FROM order_change)
QUALIFY change_kind <> 'D' AND status IN (1, 2, 3)
    AND coalesce(resumed_at, max(changed_at) OVER ()) > changed_at + INTERVAL 168 HOURS
