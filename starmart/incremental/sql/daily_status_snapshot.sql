WITH spans AS (
    SELECT *, if(is_change, changed_at::DATE, '-infinity') AS first_day,
        lead(changed_at::DATE, 1, 'infinity') OVER (PARTITION BY order_id ORDER BY version) AS replaced_on
    FROM order_versions
)
SELECT full_date AS snapshot_date, status, count(*) AS real_orders, coalesce(sum(total_paid), 0) AS order_value,
    real_orders / sum(real_orders) OVER (PARTITION BY full_date) AS order_share
FROM dim_date JOIN spans ON first_day <= full_date AND full_date < replaced_on
WHERE full_date >= '2014-10-01' AND status IS NOT NULL
GROUP BY full_date, status
