SELECT category, taken::DOUBLE AS revenue, (sum(taken) OVER so_far)::DOUBLE AS running_total,
       round(sum(taken * 100000) OVER so_far / nullif(sum(taken * 100) OVER (), 0)) / 10
           AS running_pct_of_total
FROM (SELECT category, sum(amount) AS taken
      FROM bought JOIN products USING (product_id) GROUP BY ALL)
WINDOW so_far AS (ORDER BY taken DESC NULLS LAST, category NULLS FIRST)
