WITH buyers AS (
    SELECT customer_id, list(DISTINCT date_trunc('month', order_date)) AS months
    FROM headers JOIN customers USING (customer_id)
    WHERE status = 'Completed' AND order_date <= DATE '2025-12-31' GROUP BY ALL
), states AS (
    SELECT first_day, list_contains(months, first_day) AS active,
           list_contains(months, first_day - INTERVAL 1 MONTH) AS was_active,
           list_min(months) = first_day AS is_new
    FROM buyers,
         (SELECT unnest(generate_series(min(list_min(months)), max(list_max(months)),
                                        INTERVAL 1 MONTH)) AS first_day FROM buyers)
)
SELECT strftime(first_day, '%Y-%m') AS month,
       count(*) FILTER (active) AS active_customers,
       count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (active AND was_active) AS retained_customers,
       count(*) FILTER (active AND NOT was_active AND NOT is_new) AS returning_customers,
       count(*) FILTER (was_active AND NOT active) AS lapsed_customers
FROM states GROUP BY ALL
