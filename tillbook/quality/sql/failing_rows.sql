-- Every row that fails a standard check, as of the day in the table audit_day.
WITH outcomes AS (
    SELECT unnest(['DQ1_DUPLICATE_CUSTOMER', 'DQ2_MISSING_EMAIL', 'DQ2_MISSING_CITY'])
               AS check_name,
           unnest(['HIGH', 'MEDIUM', 'LOW']) AS severity,
           'shop_customers' AS table_name, customer_id AS row_id,
           unnest([namesakes > 1, email IS NULL, city IS NULL]) AS fails
    FROM (SELECT *, count(email) OVER (PARTITION BY name_key, email) AS namesakes FROM customers)
    UNION ALL
    SELECT unnest(['DQ5_NEGATIVE_PRICE', 'DQ5_NULL_PRICE']), unnest(['HIGH', 'MEDIUM']),
           'shop_products', product_id, unnest([list_price < 0, list_price IS NULL])
    FROM products
    UNION ALL
    SELECT unnest(['DQ4_ORPHANED_ORDER_CUSTOMER', 'DQ7_FUTURE_DATED_ORDER']),
           unnest(['CRITICAL', 'HIGH']), 'shop_orders', order_id,
           unnest([customers.customer_id IS NULL, order_date > (SELECT as_of FROM audit_day)])
    FROM headers LEFT JOIN customers USING (customer_id)
    UNION ALL
    SELECT unnest(['DQ4_ORPHANED_ORDERITEM_PRODUCT', 'DQ5_NEGATIVE_QUANTITY',
                   'DQ6_PRICE_MISMATCH']),
           unnest(['CRITICAL', 'HIGH', 'MEDIUM']), 'shop_order_items', order_item_id,
           unnest([products.product_id IS NULL, quantity < 0, abs(unit_price - list_price) > 0.01])
    FROM lines LEFT JOIN products USING (product_id)
)
SELECT * EXCLUDE (fails) FROM outcomes WHERE fails
