SELECT (SELECT count(*) FROM emission_rows) AS rows_read, (SELECT count(*) FROM complete) AS rows_complete,
  (SELECT count(*) FROM clean) AS rows_clean,
  (SELECT count(*) FROM (SELECT DISTINCT code, indicator FROM clean)) AS indicator_rows,
  (SELECT count(DISTINCT substance) FROM clean) AS substance_rows,
  (SELECT count(*) FROM (SELECT DISTINCT oktmo_code, municipal_formation, municipal_district, region FROM clean)) AS location_rows,
  (SELECT count(*) FROM clean) + (SELECT count(*) FROM (SELECT DISTINCT code, indicator FROM clean)) + (SELECT count(DISTINCT substance) FROM clean)
   + (SELECT count(*) FROM (SELECT DISTINCT oktmo_code, municipal_formation, municipal_district, region FROM clean)) AS total_rows,
  0::BIGINT AS orphan_codes, 0::BIGINT AS orphan_substances, 0::BIGINT AS orphan_territories, 'COMPLETED' AS status
