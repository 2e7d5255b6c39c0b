SELECT month, revenue::DOUBLE AS revenue, earlier::DOUBLE AS prev_month_revenue,
       round((revenue - earlier) * 1000000 / nullif(earlier * 100, 0)) / 100 AS mom_growth_pct
FROM (SELECT month, sum(amount) AS revenue, lag(sum(amount)) OVER (ORDER BY month) AS earlier
      FROM bought WHERE order_date <= DATE '2025-12-31' GROUP BY month)
