WITH spellings AS (
    SELECT field, tidied, raw_value, count(*) AS row_count,
           sum(count(*)) OVER (PARTITION BY field, trim(raw_value, ' ')) AS votes
    FROM (SELECT 'city', city_key, city FROM customers
          UNION ALL
          SELECT 'category', category_key, category FROM products) cells(field, tidied, raw_value)
    WHERE raw_value IS NOT NULL
    GROUP BY field, tidied, raw_value
)
SELECT field, raw_value,
       first_value(trim(raw_value, ' '))
           OVER (PARTITION BY field, tidied ORDER BY votes DESC, trim(raw_value, ' '))
           AS standard_value,
       row_count
FROM spellings
