WITH cells AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort, DATE '2025-12-31'))) AS age
    FROM (SELECT date_trunc('month', signup_date) AS cohort, count(*) AS cohort_size
          FROM customers GROUP BY ALL)
), takings AS (
    SELECT date_trunc('month', signup_date) AS cohort,
           date_diff('month', signup_date, order_date) AS age, sum(amount) AS taken
    FROM sales JOIN customers USING (customer_id) GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, age::INTEGER AS month_number, cohort_size,
       coalesce(taken, 0)::DOUBLE AS revenue,
       sum(coalesce(taken, 0)) OVER (PARTITION BY cohort ORDER BY age) / cohort_size
           AS value_per_customer
FROM cells LEFT JOIN takings USING (cohort, age)
