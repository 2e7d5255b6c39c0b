SELECT month, count(*) AS line_count, sum(amount)::DOUBLE AS revenue
FROM bought WHERE order_date <= DATE '2025-12-31' GROUP BY ALL
