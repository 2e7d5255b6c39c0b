SELECT ['month+city+category', 'month+city', 'month+category', 'month', 'city+category', 'city',
        'category', 'total'][1 + grouping(month, city_key, category_key)] AS grain,
       month, city_key AS city, category_key AS category,
       coalesce(sum(amount), 0)::DOUBLE AS revenue,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM fact
WHERE status = 'Completed'
GROUP BY CUBE (month, city_key, category_key)
HAVING count(*) > 0
