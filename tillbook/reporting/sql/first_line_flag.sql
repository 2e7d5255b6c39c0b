SELECT order_item_id, order_id,
       (order_id IS NOT NULL
        AND row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) = 1)::INTEGER
           AS is_first_line_of_order
FROM lines
