SELECT customer_id, recency_days, frequency, spent::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // everyone)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // everyone)::INTEGER AS m_score
FROM (SELECT customer_id, (DATE '2025-12-31' - max(order_date))::INTEGER AS recency_days,
             count(DISTINCT order_id) AS frequency, sum(amount) AS spent,
             count(*) OVER () AS everyone
      FROM sales JOIN customers USING (customer_id)
      WHERE order_date <= DATE '2025-12-31' GROUP BY customer_id)
