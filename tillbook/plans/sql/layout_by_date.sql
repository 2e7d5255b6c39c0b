SELECT month AS order_month, status, count(*) AS order_count,
       min(order_date) AS first_date, max(order_date) AS last_date,
       count(*) FILTER (month BETWEEN '2023-06' AND '2023-12') AS period_orders
FROM headers GROUP BY ALL
