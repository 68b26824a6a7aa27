SELECT section, year, region, substance, CAST(grouping_id(year, region, substance) AS INTEGER) AS level,
  sum(CAST(value AS DECIMAL(38,10)))::DOUBLE AS value, count(*) AS rows
FROM enriched
GROUP BY GROUPING SETS (
  (section, year, region, substance), (section, year, region), (section, year, substance), (section, region, substance),
  (section, year), (section, region), (section, substance), (section))
