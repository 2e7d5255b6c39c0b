SELECT customer_id, count(*) AS order_count, sum(amount)::DOUBLE AS total_spent
FROM lines JOIN headers USING (order_id)
WHERE status = 'Completed' AND month BETWEEN '2023-06' AND '2023-12'
GROUP BY ALL
