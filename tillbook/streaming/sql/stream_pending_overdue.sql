SELECT order_id, pending_since,
       min(changed_at) FILTER (changed_at >= pending_since
                               AND (is_deleted OR status IN ('Completed', 'Cancelled', 'Refunded')))
           AS settled_at
FROM (SELECT order_id, min(changed_at) AS pending_since
      FROM changes WHERE status = 'Pending' AND is_deleted IS NOT TRUE GROUP BY ALL)
JOIN changes USING (order_id)
GROUP BY ALL
HAVING coalesce(settled_at, (SELECT max(changed_at) FROM changes))
       > pending_since + INTERVAL 48 HOURS
