SELECT date_trunc('hour', changed_at) AS hour_start, change_kind, count(*) AS change_count,
    count(*) FILTER (status = 6) AS cancelled_count,
    count(*) FILTER (published_at > changed_at + INTERVAL 1 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM order_change)
GROUP BY ALL
