SELECT order_item_id,
       min(order_item_id) OVER (PARTITION BY order_id, product_id, quantity, unit_price)
           AS original_id,
       order_id, amount::DOUBLE AS line_total
FROM lines
WHERE order_id IS NOT NULL
QUALIFY original_id < order_item_id
