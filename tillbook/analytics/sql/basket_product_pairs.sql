WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS seen_in FROM baskets)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.seen_in AS a_baskets, b.seen_in AS b_baskets,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.seen_in * b.seen_in) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.seen_in, b.seen_in
HAVING count(*) >= 3
