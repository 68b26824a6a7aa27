SELECT sum(CAST(value AS DECIMAL(38,10)))::DOUBLE / 1000 AS total_kt,
  (SELECT avg(s) / 1000 FROM (SELECT sum(CAST(value AS DECIMAL(38,10)))::DOUBLE AS s FROM sel WHERE municipal_district IS NOT NULL GROUP BY municipal_district)) AS mean_kt,
  count(DISTINCT municipal_district) AS locations, count(DISTINCT year) AS years FROM sel
