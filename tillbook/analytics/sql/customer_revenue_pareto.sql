SELECT customer_id, spent::DOUBLE AS lifetime_revenue,
       rank() OVER (ORDER BY spent DESC) AS revenue_rank,
       (sum(spent) OVER (ORDER BY spent DESC, customer_id))::DOUBLE AS running_total,
       running_total / nullif(sum(spent) OVER (), 0) AS running_share
FROM (SELECT customer_id, sum(amount) AS spent
      FROM sales JOIN customers USING (customer_id) GROUP BY ALL)
