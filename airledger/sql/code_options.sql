SELECT code, label, CAST(row_number() OVER (ORDER BY label, code) AS INTEGER) AS position FROM (
  SELECT DISTINCT e.code, coalesce(c.label, e.code || ' - (no description)') AS label
  FROM enriched e LEFT JOIN code_labels c ON c.code = e.code
  WHERE e.code IS NOT NULL)
