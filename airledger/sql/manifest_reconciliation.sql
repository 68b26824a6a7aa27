WITH names AS (SELECT file_name FROM delivery_files UNION SELECT source_file FROM emission_rows UNION SELECT file_name FROM delivery_lines),
found AS (SELECT file_name, sum(n) AS n FROM (
  SELECT source_file AS file_name, count(*) AS n FROM emission_rows GROUP BY source_file
  UNION ALL SELECT file_name, count(*) FROM delivery_lines WHERE line_no <> 1 AND line <> '' AND line <> chr(13) GROUP BY file_name) GROUP BY file_name)
SELECT n.file_name, d.declared_rows, CAST(coalesce(f.n, 0) AS BIGINT) AS rows_found,
  CASE WHEN d.declared_rows IS NULL THEN NULL ELSE d.declared_rows = coalesce(f.n, 0) END AS matches
FROM names n LEFT JOIN found f ON f.file_name = n.file_name LEFT JOIN delivery_files d ON d.file_name = n.file_name
