SELECT month, category_key AS category,
       (row_number() OVER (shelf ORDER BY taken DESC, product_id))::INTEGER AS place,
       product_id, taken::DOUBLE AS revenue,
       taken / nullif(sum(taken) OVER shelf, 0) AS category_share
FROM (SELECT month, category_key, product_id, sum(amount) AS taken
      FROM sales JOIN products USING (product_id)
      WHERE order_date <= DATE '2025-12-31' GROUP BY ALL)
WINDOW shelf AS (PARTITION BY month, category_key)
QUALIFY place <= 3
