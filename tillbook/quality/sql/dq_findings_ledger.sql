WITH audit_day AS (SELECT DATE '2025-12-31' AS as_of)
SELECT * FROM (${failing_rows})
