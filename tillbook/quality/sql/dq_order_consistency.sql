SELECT 'line_without_order' AS issue, order_item_id AS row_id
FROM lines ANTI JOIN headers USING (order_id)
UNION ALL
SELECT 'order_without_lines', order_id FROM headers ANTI JOIN lines USING (order_id)
UNION ALL
SELECT 'undated_order', order_id FROM headers WHERE order_date IS NULL
UNION ALL
SELECT 'order_before_signup', order_id
FROM headers JOIN customers USING (customer_id) WHERE order_date < signup_date
UNION ALL
SELECT 'unknown_status', order_id
FROM headers WHERE (status IN ('Completed', 'Cancelled', 'Refunded', 'Pending')) IS NOT TRUE
