WITH takings AS (
    SELECT order_date AS sale_date, sum(amount) AS taken
    FROM sales WHERE order_date <= DATE '2025-12-31' GROUP BY ALL
), calendar AS (
    SELECT sale_date, coalesce(taken, 0) AS taken
    FROM (SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE
                 AS sale_date FROM takings)
    LEFT JOIN takings USING (sale_date)
)
SELECT this.sale_date, this.taken::DOUBLE AS revenue,
       avg(this.taken) OVER (ORDER BY this.sale_date ROWS 6 PRECEDING) AS avg_7d,
       (sum(this.taken) OVER (PARTITION BY last_day(this.sale_date)
                              ORDER BY this.sale_date))::DOUBLE AS month_to_date,
       earlier.taken::DOUBLE AS last_year_revenue
FROM calendar this LEFT JOIN calendar earlier ON earlier.sale_date = this.sale_date - 364
