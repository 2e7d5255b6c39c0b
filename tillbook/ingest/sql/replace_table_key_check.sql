SELECT customer_id, count(*) AS row_count,
       count(DISTINCT (full_name, email, city, signup_date)) AS distinct_rows,
       CASE WHEN customer_id IS NULL THEN 'null_key'
            WHEN distinct_rows = 1 THEN 'repeated_row'
            ELSE 'conflict' END AS problem
FROM shop_customer_staging
GROUP BY customer_id
HAVING customer_id IS NULL OR row_count > 1
