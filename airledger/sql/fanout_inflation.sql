WITH pos AS (SELECT * FROM clean WHERE value > 0)
SELECT 'indicator_codes' AS dimension, d.code AS key_value, d.n AS dim_rows,
  (SELECT sum(CAST(value AS DECIMAL(38,10)))::DOUBLE FROM pos WHERE pos.code = d.code) AS fact_value,
  (SELECT sum(CAST(value AS DECIMAL(38,10)))::DOUBLE FROM enriched e WHERE e.code = d.code) AS joined_value
FROM (SELECT code, count(*) AS n FROM indicator_codes WHERE code IS NOT NULL GROUP BY code HAVING count(*) >= 2) d
WHERE d.code IN (SELECT code FROM pos)
UNION ALL
SELECT 'location_codes', d.oktmo_code, d.n,
  (SELECT sum(CAST(value AS DECIMAL(38,10)))::DOUBLE FROM pos WHERE pos.oktmo_code = d.oktmo_code),
  (SELECT sum(CAST(value AS DECIMAL(38,10)))::DOUBLE FROM enriched e WHERE e.oktmo_code = d.oktmo_code)
FROM (SELECT oktmo_code, count(*) AS n FROM location_codes WHERE oktmo_code IS NOT NULL GROUP BY oktmo_code HAVING count(*) >= 2) d
WHERE d.oktmo_code IN (SELECT oktmo_code FROM pos)
