SELECT customer_id, min(customer_id) OVER (PARTITION BY name_key, email) AS original_id,
       name_key, email
FROM customers
WHERE email IS NOT NULL
QUALIFY original_id < customer_id
