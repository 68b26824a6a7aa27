WITH codes AS (SELECT DISTINCT code FROM indicator_codes WHERE code IS NOT NULL),
places AS (SELECT DISTINCT oktmo_code FROM location_codes WHERE oktmo_code IS NOT NULL),
repaired AS (
  SELECT source_file, line_no, code, oktmo_code,
    CASE WHEN code NOT IN (FROM codes) AND upper(trim(code, ' ')) IN (FROM codes) THEN upper(trim(code, ' ')) END AS c,
    CASE WHEN oktmo_code NOT IN (FROM places) AND regexp_full_match(oktmo_code, '[0-9]{1,7}') AND lpad(oktmo_code, 8, '0') IN (FROM places)
      THEN lpad(oktmo_code, 8, '0') END AS o
  FROM clean)
SELECT source_file, line_no, coalesce(c, code) AS code, coalesce(o, oktmo_code) AS oktmo_code,
  c IS NOT NULL AS code_repaired, o IS NOT NULL AS territory_repaired
FROM repaired WHERE c IS NOT NULL OR o IS NOT NULL
