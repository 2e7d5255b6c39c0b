SELECT customer_id, trim(full_name, ' ') AS customer_name, spent::DOUBLE AS lifetime_revenue,
       rank() OVER (ORDER BY spent DESC NULLS LAST) AS revenue_rank,
       round(spent * 1000000 / nullif(sum(spent * 100) OVER (), 0)) / 100 AS pct_of_total_revenue
FROM (SELECT customer_id, sum(amount) AS spent FROM bought GROUP BY ALL)
JOIN customers USING (customer_id)
QUALIFY row_number() OVER (ORDER BY spent DESC NULLS LAST, customer_id) <= 10
