WITH s AS (SELECT region, year, oktmo_code, sum(CAST(value AS DECIMAL(38,10))) AS v FROM enriched
  WHERE region IS NOT NULL AND year IS NOT NULL AND oktmo_code IS NOT NULL GROUP BY region, year, oktmo_code)
SELECT region, year, oktmo_code, v::DOUBLE AS value, CAST(rank() OVER (PARTITION BY region, year ORDER BY v DESC) AS INTEGER) AS rank FROM s
