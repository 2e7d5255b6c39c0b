SELECT month, defect, count(*) AS checked_lines, count(*) FILTER (affected) AS affected_lines,
       affected_lines / checked_lines AS affected_share,
       coalesce(sum(abs(amount)) FILTER (affected), 0)::DOUBLE AS affected_amount
FROM (SELECT month, amount,
             unnest(['orphan_customer', 'orphan_product', 'negative_quantity', 'price_mismatch'])
                 AS defect,
             unnest([customers.customer_id IS NULL, products.product_id IS NULL, quantity < 0,
                     abs(unit_price - list_price) > 0.01]) AS affected
      FROM lines JOIN headers USING (order_id)
      LEFT JOIN customers USING (customer_id)
      LEFT JOIN products USING (product_id))
GROUP BY month, defect
