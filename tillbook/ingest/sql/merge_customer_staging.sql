WITH accepted AS (
    SELECT * FROM (SELECT DISTINCT * FROM shop_customer_staging)
    QUALIFY count(customer_id) OVER (PARTITION BY customer_id) = 1
), changed AS (
    SELECT * FROM accepted EXCEPT SELECT * FROM shop_customers
)
SELECT *, if(customer_id IN (SELECT customer_id FROM shop_customers), 'updated', 'inserted')
          AS change_type
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM shop_customers ANTI JOIN changed USING (customer_id)
