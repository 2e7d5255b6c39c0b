SELECT product_id, list_price::DOUBLE AS catalogue_price,
       arg_max(price, (changed_at, price_change_id))::DOUBLE AS logged_price,
       max(changed_at) AS logged_since
FROM products LEFT JOIN price_entries USING (product_id)
GROUP BY product_id, list_price
HAVING catalogue_price IS NULL OR catalogue_price != logged_price
