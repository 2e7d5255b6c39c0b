SELECT customer_id, round(10 * sum(gap) / count(gap)) / 10 AS avg_days_between_orders,
       count(gap) AS repeat_order_count
FROM (SELECT customer_id,
             nullif(lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
                    - order_date, 0) AS gap
      FROM headers WHERE status = 'Completed')
GROUP BY ALL
HAVING repeat_order_count >= 3
ORDER BY avg_days_between_orders, customer_id NULLS FIRST
LIMIT 15
