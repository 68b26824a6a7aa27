SELECT c.year, count(*) AS rows,
  CAST(min(year(f.delivered_at AT TIME ZONE 'UTC') - c.year) AS INTEGER) AS min_lag,
  CAST(max(year(f.delivered_at AT TIME ZONE 'UTC') - c.year) AS INTEGER) AS max_lag,
  count(*) FILTER (WHERE year(f.delivered_at AT TIME ZONE 'UTC') - c.year > 1) AS late_rows
FROM clean c JOIN delivery_files f ON f.file_name = c.source_file WHERE c.year IS NOT NULL GROUP BY c.year
