WITH states AS (
    SELECT false AS is_after, order_id, order_date, status FROM headers
    UNION ALL
    SELECT true, order_id, order_date, status
    FROM headers ANTI JOIN winning_changes USING (order_id)
    UNION ALL
    SELECT true, order_id, order_day, status FROM winning_changes WHERE is_deleted IS NOT TRUE
)
SELECT strftime(order_date, '%Y-%m') AS month,
       sum(if(is_after, 0, amount))::DOUBLE AS revenue_before,
       sum(if(is_after, amount, 0))::DOUBLE AS revenue_after,
       sum(if(is_after, amount, -amount))::DOUBLE AS difference
FROM states JOIN lines USING (order_id)
WHERE status = 'Completed' AND order_date <= DATE '2025-12-31'
  AND quantity > 0 AND unit_price IS NOT NULL
GROUP BY ALL
