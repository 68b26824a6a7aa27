SELECT * FROM (
  SELECT 'air_emissions' AS table_name, count(*) AS rows FROM clean
  UNION ALL SELECT 'indicator_codes', count(*) FROM (SELECT DISTINCT code, indicator FROM clean)
  UNION ALL SELECT 'substance_types', count(DISTINCT substance) FROM clean
  UNION ALL SELECT 'location_codes', count(*) FROM (SELECT DISTINCT oktmo_code, municipal_formation, municipal_district, region FROM clean)
) UNION ALL SELECT 'total', sum(rows) FROM (
  SELECT count(*) AS rows FROM clean
  UNION ALL SELECT count(*) FROM (SELECT DISTINCT code, indicator FROM clean)
  UNION ALL SELECT count(DISTINCT substance) FROM clean
  UNION ALL SELECT count(*) FROM (SELECT DISTINCT oktmo_code, municipal_formation, municipal_district, region FROM clean)
)
