SELECT strftime(order_day, '%Y-%m') AS order_month, status, count(*) AS order_count
FROM winning_changes WHERE is_deleted IS NOT TRUE GROUP BY ALL
