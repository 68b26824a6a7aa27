WITH edges AS (SELECT y.file_name AS y, y.delivered_at AS y_at, x.file_name AS x FROM delivery_files y JOIN delivery_files x
  ON y.replaces_file = x.file_name AND y.delivered_at > x.delivered_at),
pairs AS (SELECT y AS file_name, x AS replaced_file FROM edges
  WHERE y IN (SELECT source_file FROM emission_rows) AND x IN (SELECT source_file FROM emission_rows)),
amounts AS (
  SELECT file_name, replaced_file, region, substance, 0 AS old, CAST(value AS DECIMAL(38,10)) AS new FROM pairs JOIN enriched ON source_file = file_name
  UNION ALL SELECT file_name, replaced_file, region, substance, CAST(value AS DECIMAL(38,10)), 0 FROM pairs JOIN enriched ON source_file = replaced_file),
scoped AS (
  SELECT file_name, replaced_file, 'total' AS scope, NULL AS item, 0 AS old, 0 AS new FROM pairs
  UNION ALL SELECT file_name, replaced_file, 'total', NULL, old, new FROM amounts
  UNION ALL SELECT file_name, replaced_file, 'region', region, old, new FROM amounts WHERE region IS NOT NULL
  UNION ALL SELECT file_name, replaced_file, 'substance', substance, old, new FROM amounts)
SELECT file_name, replaced_file, scope, item, sum(old)::DOUBLE AS old_value, sum(new)::DOUBLE AS new_value, round((sum(new) - sum(old))::DOUBLE, 6) AS change
FROM scoped GROUP BY file_name, replaced_file, scope, item
