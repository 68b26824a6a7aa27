SELECT 'indicator_codes' AS dimension, 'code' AS key_column,
  (SELECT count(DISTINCT code) FROM clean WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM indicator_codes)) AS missing_keys
UNION ALL SELECT 'substance_types', 'substance',
  (SELECT count(DISTINCT substance) FROM clean WHERE substance IS NOT NULL AND substance NOT IN (SELECT substance FROM substance_types))
UNION ALL SELECT 'location_codes', 'oktmo_code',
  (SELECT count(DISTINCT oktmo_code) FROM clean WHERE oktmo_code IS NOT NULL AND oktmo_code NOT IN (SELECT oktmo_code FROM location_codes))
