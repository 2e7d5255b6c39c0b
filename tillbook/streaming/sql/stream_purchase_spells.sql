WITH paused AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
              AS pause
    FROM headers
    WHERE status = 'Completed' AND customer_id IS NOT NULL AND order_date <= DATE '2025-12-31'
)
SELECT customer_id, min(order_date) AS first_date, max(order_date) AS last_date,
       count(*) AS order_count
FROM (SELECT *, count(*) FILTER (pause > 30) OVER (PARTITION BY customer_id ORDER BY order_date)
                AS spell
      FROM paused)
GROUP BY customer_id, spell
