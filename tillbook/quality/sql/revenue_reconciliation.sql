WITH judged AS (
    SELECT amount,
           [if(quantity > 0, NULL, 'quantity'),
            if(order_date <= DATE '2025-12-31', NULL, 'date'),
            if(customers.customer_id IS NULL, 'customer', NULL),
            if(products.product_id IS NULL, 'product', NULL)] AS defects
    FROM lines JOIN headers USING (order_id)
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN products USING (product_id)
    WHERE status = 'Completed'
), booked AS (
    SELECT report, amount,
           CASE WHEN list_contains(defects, one) THEN one
                WHEN list_contains(defects, other) THEN other END AS heading
    FROM (VALUES ('monthly_revenue_growth', 'quantity', 'date'),
                 ('top_customers', 'quantity', 'customer'),
                 ('category_pareto', 'quantity', 'product'),
                 ('monthly_summary', 'customer', 'product')) reports(report, one, other)
    LEFT JOIN judged ON true
)
SELECT report, coalesce(sum(amount), 0)::DOUBLE AS gross,
       coalesce(sum(amount) FILTER (heading = 'quantity'), 0)::DOUBLE AS less_quantity,
       coalesce(sum(amount) FILTER (heading = 'date'), 0)::DOUBLE AS less_date,
       coalesce(sum(amount) FILTER (heading = 'customer'), 0)::DOUBLE AS less_customer,
       coalesce(sum(amount) FILTER (heading = 'product'), 0)::DOUBLE AS less_product,
       coalesce(sum(amount) FILTER (heading IS NULL), 0)::DOUBLE AS reported
FROM booked GROUP BY report
