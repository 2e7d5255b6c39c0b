SELECT order_item_id, unit_price::DOUBLE AS charged_price, price::DOUBLE AS logged_price,
       CASE WHEN unit_price IS NULL OR price IS NULL THEN 'unknown'
            WHEN abs(unit_price - price) > 0.01 THEN 'mismatch'
            ELSE 'match' END AS verdict
FROM lines
LEFT JOIN headers USING (order_id)
LEFT JOIN price_entries
    ON price_entries.product_id = lines.product_id AND changed_at::DATE <= order_date
QUALIFY row_number() OVER (PARTITION BY order_item_id
                           ORDER BY changed_at DESC, price_change_id DESC) = 1
