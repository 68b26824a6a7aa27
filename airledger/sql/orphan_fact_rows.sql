SELECT source_file, line_no, code_missing, substance_missing, territory_missing FROM (
  SELECT source_file, line_no,
    code NOT IN (SELECT code FROM indicator_codes WHERE code IS NOT NULL) AS code_missing,
    substance NOT IN (SELECT substance FROM substance_types WHERE substance IS NOT NULL) AS substance_missing,
    coalesce(oktmo_code NOT IN (SELECT oktmo_code FROM location_codes WHERE oktmo_code IS NOT NULL), false) AS territory_missing
  FROM clean) WHERE code_missing OR substance_missing OR territory_missing
