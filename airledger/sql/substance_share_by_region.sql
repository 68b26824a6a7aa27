WITH s AS (SELECT region, year, substance, sum(CAST(value AS DECIMAL(38,10))) AS v FROM enriched
  WHERE region IS NOT NULL AND year IS NOT NULL AND substance IS NOT NULL GROUP BY region, year, substance)
SELECT region, year, substance, v::DOUBLE AS value, v::DOUBLE / (sum(v) OVER (PARTITION BY region, year))::DOUBLE AS share FROM s
