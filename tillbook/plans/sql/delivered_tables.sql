-- Within the statement that follows, the tables are as the waiting deliveries leave them.
WITH merged_customers AS (SELECT * EXCLUDE (change_type) FROM (${merge_customer_staging})),
merged_orders AS (SELECT * EXCLUDE (change_id) FROM (${merge_order_feed})),
merged_lines AS (
    SELECT * FROM shop_order_items
    UNION ALL
    SELECT * EXCLUDE (upload_line_id, outcome) FROM (${import_item_uploads}) WHERE outcome = 'loaded'
),
shop_customers AS (SELECT * FROM merged_customers),
shop_orders AS (SELECT * FROM merged_orders),
shop_order_items AS (SELECT * FROM merged_lines)
