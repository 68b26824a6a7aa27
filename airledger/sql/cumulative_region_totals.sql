WITH s AS (SELECT region, year, sum(CAST(value AS DECIMAL(38,10))) AS v FROM enriched
  WHERE region IS NOT NULL AND year IS NOT NULL GROUP BY region, year)
SELECT region, year, v::DOUBLE AS value, (sum(v) OVER (PARTITION BY region ORDER BY year))::DOUBLE AS cumulative FROM s
