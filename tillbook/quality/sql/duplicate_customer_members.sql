SELECT 'DQ1_DUPLICATE_CUSTOMER' AS check_name, 'HIGH' AS severity, customer_id, name_key, email,
       min(customer_id) OVER person AS original_id, count(*) OVER person AS duplicate_count
FROM customers WHERE email IS NOT NULL
WINDOW person AS (PARTITION BY name_key, email)
QUALIFY duplicate_count > 1
