WITH RECURSIVE everything AS (
    SELECT count(DISTINCT order_id) AS all_baskets FROM baskets
), holders AS (
    SELECT order_id, [product_id] AS ids FROM baskets
    UNION ALL
    SELECT order_id, list_append(ids, product_id)
    FROM holders JOIN baskets USING (order_id), everything
    WHERE product_id > ids[-1]
    QUALIFY 500 * count(*) OVER (PARTITION BY ids, product_id) >= greatest(500 * 5, all_baskets)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS set_size,
       count(*) AS basket_count, count(*) / any_value(all_baskets) AS support
FROM holders, everything
WHERE len(ids) > 1
GROUP BY ids
