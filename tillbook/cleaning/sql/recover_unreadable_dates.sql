WITH unreadable(field, row_id, raw_value) AS (
    SELECT 'signup_date', customer_id, shop_customers.signup_date
    FROM shop_customers JOIN customers USING (customer_id) WHERE customers.signup_date IS NULL
    UNION ALL
    SELECT 'order_date', order_id, shop_orders.order_date
    FROM shop_orders JOIN headers USING (order_id) WHERE headers.order_date IS NULL
)
SELECT *,
       CASE WHEN raw_value SIMILAR TO ' *(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}) *'
                 AND NOT contains(raw_value, '0000')
            THEN try_strptime(raw_value, ['%Y-%m-%d', '%d/%m/%Y'])::DATE END AS proposed_date,
       day(proposed_date) <= 12 AND day(proposed_date) <> month(proposed_date) AS is_ambiguous
FROM unreadable WHERE raw_value IS NOT NULL
