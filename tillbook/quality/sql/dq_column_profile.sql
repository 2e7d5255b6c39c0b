WITH cells AS (
    UNPIVOT (SELECT 'shop_customers' AS table_name, COLUMNS(*)::VARCHAR FROM shop_customers
             UNION ALL BY NAME
             SELECT 'shop_products' AS table_name, COLUMNS(*)::VARCHAR
             FROM (SELECT * REPLACE (if(unit_price = 0, 0, unit_price) AS unit_price)
                   FROM shop_products)
             UNION ALL BY NAME
             SELECT 'shop_orders' AS table_name, COLUMNS(*)::VARCHAR FROM shop_orders
             UNION ALL BY NAME
             SELECT 'shop_order_items' AS table_name, COLUMNS(*)::VARCHAR
             FROM (SELECT * REPLACE (if(unit_price = 0, 0, unit_price) AS unit_price)
                   FROM shop_order_items))
    ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE cell
)
SELECT table_name, column_name, row_count,
       (row_count - coalesce(sum(holders), 0))::BIGINT AS null_count,
       count(cell) AS distinct_count,
       coalesce(max(holders), 0) AS top_count,
       if(is_text, coalesce(sum(holders) FILTER (trim(cell, ' ') = ''), 0), NULL)::BIGINT
           AS blank_count,
       if(is_text, max(length(cell)), NULL)::INTEGER AS max_length
FROM (SELECT *, column_name NOT SIMILAR TO '.*_id|quantity|unit_price' AS is_text
      FROM (${load_shop_tables}))
LEFT JOIN (SELECT *, count(*) AS holders FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY table_name, column_name, row_count, is_text
