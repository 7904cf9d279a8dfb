SELECT order_id,
    CASE WHEN o.order_id IS NULL THEN 'added' WHEN n.order_id IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    if(change_kind = 'changed', concat_ws(',',
        if(o.seller_id IS DISTINCT FROM n.seller_id, 'seller_id', NULL),
        if(o.date_id IS DISTINCT FROM n.date_id, 'date_id', NULL),
        if(o.status <> n.status, 'status', NULL),
        if(o.channel <> n.channel, 'channel', NULL),
        if(o.total_paid IS DISTINCT FROM n.total_paid, 'total_paid', NULL)), NULL) AS changed_columns,
    o.status AS old_status, n.status AS new_status, o.total_paid AS old_total, n.total_paid AS new_total
FROM dim_order o FULL JOIN changed_orders n USING (order_id)
WHERE changed_columns IS DISTINCT FROM ''
