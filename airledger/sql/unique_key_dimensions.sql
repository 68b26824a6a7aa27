WITH described AS (
  SELECT 'indicator_codes' AS dimension, code AS key_value, indicator, NULL AS formation, NULL AS district, NULL AS region, count(*) AS n
  FROM clean GROUP BY code, indicator
  UNION ALL SELECT 'location_codes', oktmo_code, NULL, municipal_formation, municipal_district, region, count(*)
  FROM clean WHERE oktmo_code IS NOT NULL GROUP BY oktmo_code, municipal_formation, municipal_district, region)
SELECT dimension, key_value, indicator, formation AS municipal_formation, district AS municipal_district, region,
  count(*) OVER (PARTITION BY dimension, key_value) AS variants, n AS rows
FROM described
QUALIFY row_number() OVER (PARTITION BY dimension, key_value
  ORDER BY n DESC, indicator NULLS LAST, formation NULLS LAST, district NULLS LAST, region NULLS LAST) = 1
