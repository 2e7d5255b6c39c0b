WITH stays AS (
    SELECT * FROM changes WHERE status IS NOT NULL AND is_deleted IS NOT TRUE
    QUALIFY status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, change_id)
), moves AS (
    SELECT order_id, status AS from_status, lead(status) OVER history AS to_status,
           epoch_us(lead(changed_at) OVER history) - epoch_us(changed_at) AS microseconds
    FROM stays
    WINDOW history AS (PARTITION BY order_id ORDER BY changed_at, change_id)
)
SELECT from_status, to_status, count(*) AS transition_count,
       count(DISTINCT order_id) AS order_count, avg(microseconds) / 3600e6 AS avg_hours
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL
