SELECT order_id, customer_id, order_date, status, change_id
FROM winning_changes WHERE is_deleted IS NOT TRUE
UNION ALL
SELECT *, NULL FROM shop_orders ANTI JOIN winning_changes USING (order_id)
