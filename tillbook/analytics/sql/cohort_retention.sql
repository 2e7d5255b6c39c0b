SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, order_date)::INTEGER AS month_number,
       count(DISTINCT customer_id) AS active_customers,
       cohort_size,
       round(1000 * active_customers / cohort_size) / 10 AS retention_pct
FROM (SELECT customer_id, date_trunc('month', signup_date) AS cohort,
             count(*) OVER (PARTITION BY cohort) AS cohort_size
      FROM customers)
JOIN headers USING (customer_id)
WHERE status = 'Completed' AND month_number BETWEEN 0 AND 6
GROUP BY cohort_month, month_number, cohort_size
