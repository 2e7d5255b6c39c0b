SELECT order_item_id, check_name, severity, product_id
FROM (${dq_findings_ledger}) JOIN lines ON row_id = order_item_id
WHERE table_name = 'shop_order_items'
