SELECT order_item_id, product_id, quantity, q1, q3
FROM lines
JOIN (SELECT product_id,
             list(quantity ORDER BY quantity)[(count(*) + 3) // 4] AS q1,
             list(quantity ORDER BY quantity)[(3 * count(*) + 3) // 4] AS q3
      FROM lines WHERE quantity > 0 GROUP BY product_id) USING (product_id)
WHERE quantity > q3 + 3 * (q3 - q1)::BIGINT
