WITH corrected AS (
    SELECT * FROM price_entries
    QUALIFY price_change_id = max(price_change_id) OVER (PARTITION BY product_id, changed_at)
), starts AS (
    SELECT * FROM corrected
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY changed_at)
)
SELECT product_id, (row_number() OVER history)::INTEGER AS version, price::DOUBLE AS unit_price,
       changed_at AS valid_from, lead(changed_at) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY product_id ORDER BY changed_at)
