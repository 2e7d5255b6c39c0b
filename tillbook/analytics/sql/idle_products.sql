SELECT product_id, max(order_date) AS last_sale_date,
       (DATE '2025-12-31' - last_sale_date)::INTEGER AS idle_days,
       coalesce(sum(amount), 0)::DOUBLE AS lifetime_revenue
FROM products
LEFT JOIN (SELECT * FROM sales WHERE order_date <= DATE '2025-12-31') USING (product_id)
GROUP BY product_id
HAVING idle_days IS NULL OR idle_days >= 90
