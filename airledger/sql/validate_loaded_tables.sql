WITH tables AS (
  SELECT 'air_emissions' AS table_name, count(*) AS n, 'section, code, substance, value, oktmo_code, year' AS column_names, NULL::BIGINT AS missing_keys FROM clean
  UNION ALL SELECT 'indicator_codes', count(*), 'code, indicator', 0 FROM (SELECT DISTINCT code, indicator FROM clean)
  UNION ALL SELECT 'substance_types', count(DISTINCT substance), 'substance, source_type', 0 FROM clean
  UNION ALL SELECT 'location_codes', count(*), 'oktmo_code, municipal_formation, municipal_district, region', 0
    FROM (SELECT DISTINCT oktmo_code, municipal_formation, municipal_district, region FROM clean))
SELECT table_name, n AS rows, column_names, n = 0 AS is_empty, missing_keys FROM tables
