SELECT order_id, customer_id, status, count(order_item_id) AS line_count,
       coalesce(sum(amount), 0)::DOUBLE AS order_total
FROM headers LEFT JOIN lines USING (order_id) GROUP BY ALL
