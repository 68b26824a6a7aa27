WITH plain AS (
  SELECT oktmo_code, lower(trim(regexp_replace(nfc_normalize(municipal_formation), ' +', ' ', 'g'), ' ')) AS f,
    lower(trim(regexp_replace(nfc_normalize(municipal_district), ' +', ' ', 'g'), ' ')) AS d,
    lower(trim(regexp_replace(nfc_normalize(region), ' +', ' ', 'g'), ' ')) AS r
  FROM location_codes WHERE oktmo_code IS NOT NULL),
uncoded AS (
  SELECT source_file, line_no, lower(trim(regexp_replace(nfc_normalize(municipal_formation), ' +', ' ', 'g'), ' ')) AS f,
    lower(trim(regexp_replace(nfc_normalize(municipal_district), ' +', ' ', 'g'), ' ')) AS d,
    lower(trim(regexp_replace(nfc_normalize(region), ' +', ' ', 'g'), ' ')) AS r
  FROM clean WHERE region IS NOT NULL AND (oktmo_code IS NULL OR oktmo_code NOT IN (SELECT oktmo_code FROM plain))),
single AS (SELECT f, d, r, min(oktmo_code) AS oktmo_code FROM plain GROUP BY f, d, r HAVING count(DISTINCT oktmo_code) = 1)
SELECT source_file, line_no, s.oktmo_code FROM uncoded u JOIN single s
ON u.f IS NOT DISTINCT FROM s.f AND u.d IS NOT DISTINCT FROM s.d AND u.r IS NOT DISTINCT FROM s.r
