-- The order headers after the whole feed.
SELECT * EXCLUDE recorded_at FROM order_header ANTI JOIN order_change USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, change_kind, changed_at, published_at)
FROM (SELECT DISTINCT ON (order_id) * FROM order_change ORDER BY order_id, changed_at DESC, change_id DESC)
WHERE change_kind <> 'D'
