WITH g AS (SELECT municipal_district, substance_display, sum(CAST(value AS DECIMAL(38,10))) AS value FROM sel
  WHERE municipal_district IS NOT NULL AND substance_display IS NOT NULL GROUP BY municipal_district, substance_display),
t AS (SELECT municipal_district FROM g GROUP BY municipal_district ORDER BY sum(value) DESC, municipal_district LIMIT 15)
SELECT municipal_district, substance_display, value::DOUBLE AS value FROM g WHERE municipal_district IN (SELECT municipal_district FROM t)
