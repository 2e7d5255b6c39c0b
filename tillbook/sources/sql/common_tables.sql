-- The raw tables in their declared types, and the sets of rows that many definitions start from.
WITH customers AS (
    SELECT * REPLACE (
               CASE WHEN signup_date SIMILAR TO '\d{4}-\d\d-\d\d' AND signup_date > '0001'
                    THEN try_cast(signup_date AS DATE) END AS signup_date),
           trim(lower(full_name), ' ') AS name_key,
           trim(lower(city), ' ') AS city_key
    FROM shop_customers
), products AS (
    SELECT * EXCLUDE (unit_price),
           try_cast(unit_price::VARCHAR AS DECIMAL(12, 2)) AS list_price,
           trim(lower(category), ' ') AS category_key
    FROM shop_products
), headers AS (
    SELECT *, strftime(order_date, '%Y-%m') AS month
    FROM (SELECT * REPLACE (
                     CASE WHEN order_date SIMILAR TO '\d{4}-\d\d-\d\d' AND order_date > '0001'
                          THEN try_cast(order_date AS DATE) END AS order_date)
          FROM shop_orders)
), lines AS (
    SELECT *, quantity * unit_price::DECIMAL(26, 2) AS amount
    FROM (SELECT * REPLACE (try_cast(unit_price::VARCHAR AS DECIMAL(12, 2)) AS unit_price)
          FROM shop_order_items)
), price_entries AS (
    SELECT DISTINCT price_change_id, product_id, changed_at,
           try_cast(unit_price::VARCHAR AS DECIMAL(12, 2)) AS price
    FROM shop_price_log
    WHERE product_id IS NOT NULL AND changed_at IS NOT NULL AND price IS NOT NULL
), changes AS (
    SELECT DISTINCT * FROM shop_order_feed WHERE order_id IS NOT NULL AND changed_at IS NOT NULL
), winning_changes AS (
    SELECT *, CASE WHEN order_date SIMILAR TO '\d{4}-\d\d-\d\d' AND order_date > '0001'
                   THEN try_cast(order_date AS DATE) END AS order_day
    FROM changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
), bought AS (
    SELECT * FROM lines JOIN headers USING (order_id) WHERE status = 'Completed' AND quantity > 0
), sales AS (
    SELECT * FROM bought WHERE unit_price IS NOT NULL
), fact AS (
    SELECT *, CASE WHEN status = 'Completed' THEN amount END AS completed_amount
    FROM lines
    JOIN headers USING (order_id)
    JOIN customers USING (customer_id)
    JOIN products USING (product_id)
), baskets AS (
    SELECT DISTINCT order_id, product_id FROM bought JOIN products USING (product_id)
)
