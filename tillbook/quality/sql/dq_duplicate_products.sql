SELECT product_id, min(product_id) OVER (PARTITION BY name_key, list_price) AS original_id,
       name_key, list_price::DOUBLE AS unit_price
FROM (SELECT *, trim(lower(product_name), ' ') AS name_key FROM products)
WHERE name_key <> '' AND list_price IS NOT NULL
QUALIFY original_id < product_id
