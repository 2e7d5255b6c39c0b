SELECT order_item_id, order_id, order_date, status, customer_id, city, product_id, category,
       quantity, line_total
FROM (${sales_fact})
