SELECT order_item_id, if(found = '', 'clean', 'quarantine') AS destination,
       nullif(found, '') AS reasons
FROM (SELECT order_item_id, headers.order_id IS NOT NULL AS has_order,
             concat_ws(',',
                 if(has_order, NULL, 'no_order'),
                 if(has_order AND customers.customer_id IS NULL, 'no_customer', NULL),
                 if(products.product_id IS NULL, 'no_product', NULL),
                 if(NOT has_order OR order_date <= DATE '2025-12-31', NULL, 'bad_date'),
                 if(quantity > 0, NULL, 'bad_quantity'),
                 if(unit_price > 0, NULL, 'bad_price')) AS found
      FROM lines
      LEFT JOIN headers USING (order_id)
      LEFT JOIN customers USING (customer_id)
      LEFT JOIN products USING (product_id))
