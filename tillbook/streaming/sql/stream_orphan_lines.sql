SELECT order_item_id, order_id, product_id, quantity, unit_price::DOUBLE AS unit_price
FROM lines ANTI JOIN headers USING (order_id)
