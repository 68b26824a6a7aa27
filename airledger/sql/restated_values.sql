WITH present AS (SELECT DISTINCT source_file FROM emission_rows),
pairs AS (SELECT file_name, replaces_file AS replaced_file FROM delivery_files
  WHERE replaces_file IS NOT NULL AND file_name IN (SELECT source_file FROM present) AND replaces_file IN (SELECT source_file FROM present)),
sums AS (SELECT source_file, section, code, substance, oktmo_code, year, sum(CAST(value AS DECIMAL(38,10))) AS v FROM clean
  GROUP BY source_file, section, code, substance, oktmo_code, year),
n AS (SELECT p.file_name, p.replaced_file, s.section, s.code, s.substance, s.oktmo_code, s.year, s.v FROM pairs p JOIN sums s ON s.source_file = p.file_name),
o AS (SELECT p.file_name, p.replaced_file, s.section, s.code, s.substance, s.oktmo_code, s.year, s.v FROM pairs p JOIN sums s ON s.source_file = p.replaced_file)
SELECT coalesce(n.file_name, o.file_name) AS file_name, coalesce(n.replaced_file, o.replaced_file) AS replaced_file,
  coalesce(n.section, o.section) AS section, coalesce(n.code, o.code) AS code, coalesce(n.substance, o.substance) AS substance,
  coalesce(n.oktmo_code, o.oktmo_code) AS oktmo_code, coalesce(n.year, o.year) AS year,
  o.v::DOUBLE AS old_value, n.v::DOUBLE AS new_value
FROM n FULL OUTER JOIN o ON n.file_name = o.file_name AND n.section IS NOT DISTINCT FROM o.section AND n.code IS NOT DISTINCT FROM o.code
  AND n.substance IS NOT DISTINCT FROM o.substance AND n.oktmo_code IS NOT DISTINCT FROM o.oktmo_code AND n.year IS NOT DISTINCT FROM o.year
WHERE n.v IS NULL OR o.v IS NULL OR n.v <> o.v
