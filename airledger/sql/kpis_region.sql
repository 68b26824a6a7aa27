SELECT sum(CAST(value AS DECIMAL(38,10)))::DOUBLE / 1000 AS total_kt,
  (SELECT avg(s) / 1000 FROM (SELECT sum(CAST(value AS DECIMAL(38,10)))::DOUBLE AS s FROM sel WHERE region IS NOT NULL GROUP BY region)) AS mean_kt,
  count(DISTINCT region) AS locations, count(DISTINCT year) AS years FROM sel
