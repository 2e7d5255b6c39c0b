SELECT order_item_id, nullif(product_name, '') AS product_name, nullif(category, '') AS category,
       quantity, unit_price::DOUBLE AS unit_price
FROM lines LEFT JOIN products USING (product_id)
