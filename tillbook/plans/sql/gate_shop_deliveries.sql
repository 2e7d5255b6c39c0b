WITH audit_day AS (SELECT DATE '2026-01-31' AS as_of),
earlier AS (${failing_rows}),
later AS (${delivered_tables} SELECT * FROM (${common_tables} SELECT * FROM (${failing_rows}))),
checks(check_name, severity) AS (VALUES
    ('DQ1_DUPLICATE_CUSTOMER', 'HIGH'), ('DQ2_MISSING_EMAIL', 'MEDIUM'), ('DQ2_MISSING_CITY', 'LOW'),
    ('DQ4_ORPHANED_ORDER_CUSTOMER', 'CRITICAL'), ('DQ4_ORPHANED_ORDERITEM_PRODUCT', 'CRITICAL'),
    ('DQ5_NEGATIVE_PRICE', 'HIGH'), ('DQ5_NULL_PRICE', 'MEDIUM'), ('DQ5_NEGATIVE_QUANTITY', 'HIGH'),
    ('DQ6_PRICE_MISMATCH', 'MEDIUM'), ('DQ7_FUTURE_DATED_ORDER', 'HIGH')
), compared AS (
    SELECT check_name, earlier.row_id IS NOT NULL AS was_found, later.row_id IS NOT NULL AS is_found
    FROM earlier FULL JOIN later USING (check_name, row_id)
)
SELECT check_name, severity, count(*) FILTER (NOT was_found) AS new_findings,
       count(*) FILTER (NOT is_found) AS resolved_findings,
       count(*) FILTER (was_found AND is_found) AS kept_findings,
       new_findings > 0 AND severity = 'CRITICAL' AS blocks_release
FROM checks LEFT JOIN compared USING (check_name) GROUP BY check_name, severity
