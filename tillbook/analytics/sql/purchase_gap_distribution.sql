SELECT month, count(*) AS gap_count, avg(gap) AS mean_days,
       list(gap ORDER BY gap)[(count(*) + 1) // 2]::INTEGER AS median_days,
       list(gap ORDER BY gap)[(9 * count(*) + 9) // 10]::INTEGER AS p90_days
FROM (SELECT month,
             order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
      FROM headers JOIN customers USING (customer_id)
      WHERE status = 'Completed' AND order_date <= DATE '2025-12-31')
WHERE gap > 0
GROUP BY month
