SELECT substance, label, CAST(row_number() OVER (ORDER BY label, substance) AS INTEGER) AS position FROM (
  SELECT DISTINCT e.substance, coalesce(c.label, e.substance) AS label
  FROM enriched e LEFT JOIN substance_cat c ON c.substance = e.substance
  WHERE e.substance IS NOT NULL)
