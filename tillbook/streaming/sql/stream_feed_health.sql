SELECT time_bucket(INTERVAL 6 HOURS, changed_at) - to_hours(hours_back) AS window_start,
       count(*) AS deliveries,
       count(DISTINCT change_id) AS changes,
       count(DISTINCT change_id) FILTER (logged_at > changed_at + INTERVAL 1 HOUR) AS late_changes
FROM shop_order_feed, (VALUES (0), (6), (12), (18)) windows(hours_back)
WHERE changed_at IS NOT NULL
GROUP BY ALL
