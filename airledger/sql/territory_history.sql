WITH yearly AS (
  SELECT oktmo_code, year, municipal_formation AS f, municipal_district AS d, region AS r
  FROM clean WHERE oktmo_code IS NOT NULL AND year IS NOT NULL
  GROUP BY oktmo_code, year, municipal_formation, municipal_district, region
  QUALIFY row_number() OVER (PARTITION BY oktmo_code, year ORDER BY count(*) DESC, f NULLS LAST, d NULLS LAST, r NULLS LAST) = 1),
starts AS (
  SELECT * FROM yearly y WHERE NOT EXISTS (
    SELECT 1 FROM yearly p WHERE p.oktmo_code = y.oktmo_code AND p.f IS NOT DISTINCT FROM y.f AND p.d IS NOT DISTINCT FROM y.d
      AND p.r IS NOT DISTINCT FROM y.r AND p.year = (SELECT max(q.year) FROM yearly q WHERE q.oktmo_code = y.oktmo_code AND q.year < y.year)))
SELECT oktmo_code, year AS valid_from, lead(year) OVER (PARTITION BY oktmo_code ORDER BY year) - 1 AS valid_to,
  f AS municipal_formation, d AS municipal_district, r AS region FROM starts
