WITH takings AS (
    SELECT product_id, date_trunc('month', order_date) AS first_day, sum(quantity) AS units,
           sum(amount * 100)::HUGEINT AS cents
    FROM sales GROUP BY ALL
), compared AS (
    SELECT coalesce(this.first_day, earlier.first_day + INTERVAL 1 MONTH) AS first_day,
           coalesce(earlier.cents, 0) AS cents_before, coalesce(this.cents, 0) AS cents_now,
           sign(this.units - earlier.units) * sign(earlier.cents)
           * ((2 * abs((this.units - earlier.units) * earlier.cents) + earlier.units)
              // (2 * earlier.units)) AS volume
    FROM takings this
    FULL JOIN takings earlier ON this.product_id = earlier.product_id
                             AND this.first_day = earlier.first_day + INTERVAL 1 MONTH
)
SELECT strftime(first_day, '%Y-%m') AS month, sum(cents_before) / 100 AS revenue_before,
       coalesce(sum(volume), 0) / 100 AS volume_effect,
       coalesce(sum(cents_now - cents_before - volume), 0) / 100 AS price_effect,
       sum(if(volume IS NULL, cents_now - cents_before, 0)) / 100 AS range_effect,
       sum(cents_now) / 100 AS revenue
FROM compared WHERE first_day <= DATE '2025-12-31' GROUP BY ALL
