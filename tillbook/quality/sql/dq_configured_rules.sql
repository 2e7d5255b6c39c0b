WITH counts(rule_name, table_name, checked_rows, affected_rows) AS (
    SELECT unnest(['name_missing', 'balance_negative']), 'customer', count(*),
           unnest([count(*) FILTER (c_name IS NULL), count(*) FILTER (c_acctbal < 0)])
    FROM customer
    UNION ALL
    SELECT 'customer_orphan', 'orders', count(*), count(*) - count(c_custkey)
    FROM orders LEFT JOIN customer ON c_custkey = o_custkey
    UNION ALL
    SELECT unnest(['order_orphan', 'part_orphan', 'quantity_negative', 'line_key_repeated',
                   'shipped_before_order']),
           'lineitem', count(*),
           unnest([count(*) - count(o_orderkey), count(*) - count(p_partkey),
                   count(*) FILTER (l_quantity < 0), count(*) FILTER (same_key > 1),
                   count(*) FILTER (l_shipdate < o_orderdate)])
    FROM (SELECT *, count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS same_key FROM lineitem)
    LEFT JOIN orders ON o_orderkey = l_orderkey
    LEFT JOIN part ON p_partkey = l_partkey
)
SELECT *, round(10000 * affected_rows / nullif(checked_rows, 0)) / 100 AS pct_of_table FROM counts
