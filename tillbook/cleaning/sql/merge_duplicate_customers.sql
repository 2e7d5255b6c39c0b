SELECT min(customer_id) AS customer_id, count(*) AS registrations, min(signup_date) AS signup_date,
       coalesce(sum(placed), 0)::BIGINT AS order_count,
       coalesce(sum(spent), 0)::DOUBLE AS lifetime_revenue
FROM customers
LEFT JOIN (SELECT customer_id, count(*) AS placed FROM headers GROUP BY ALL) USING (customer_id)
LEFT JOIN (SELECT customer_id, sum(amount) AS spent FROM sales GROUP BY ALL) USING (customer_id)
GROUP BY name_key, email, if(email IS NULL, customers.customer_id, NULL)
