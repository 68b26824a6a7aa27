WITH levels AS (SELECT DISTINCT source_file, line_no, location_level FROM nulled),
leveled AS (SELECT e.*, CAST(e.value AS DECIMAL(38,10)) AS v, location_level FROM enriched e JOIN levels USING (source_file, line_no)
  WHERE e.region IS NOT NULL AND e.year IS NOT NULL),
below AS (SELECT DISTINCT section, year, region, code, substance FROM leveled WHERE location_level <> 'субъект')
SELECT l.section, l.year, l.region, l.location_level, count(*) AS rows, sum(v)::DOUBLE AS value,
  coalesce(sum(v) FILTER (l.location_level = 'субъект' AND b.code IS NOT NULL), 0)::DOUBLE AS double_counted
FROM leveled l LEFT JOIN below b ON (l.section, l.year, l.region, l.code, l.substance) = (b.section, b.year, b.region, b.code, b.substance)
GROUP BY l.section, l.year, l.region, l.location_level
