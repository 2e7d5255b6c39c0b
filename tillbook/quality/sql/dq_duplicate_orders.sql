SELECT order_id,
       min(order_id) OVER (PARTITION BY customer_id, order_date, content) AS original_order_id,
       len(content) AS line_count
FROM (SELECT order_id, list_sort(list((product_id, quantity, unit_price)::VARCHAR)) AS content
      FROM lines GROUP BY ALL)
JOIN headers USING (order_id)
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
QUALIFY original_order_id < order_id
