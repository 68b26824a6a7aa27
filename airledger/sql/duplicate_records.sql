SELECT section, code, substance, oktmo_code, year, value, count(*) AS copies, count(DISTINCT source_file) AS files,
  value * (count(*) - 1) AS extra_tonnes
FROM clean GROUP BY section, code, substance, oktmo_code, year, value HAVING count(*) >= 2
