WITH s AS (SELECT region, substance, year, sum(CAST(value AS DECIMAL(38,10)))::DOUBLE AS v FROM enriched
  WHERE region IS NOT NULL AND substance IS NOT NULL AND year IS NOT NULL GROUP BY region, substance, year)
SELECT region, substance, count(*) AS years, max(year) AS last_year, regr_slope(v, year) AS slope,
  regr_intercept(v, year) + regr_slope(v, year) * (max(year) + 1) AS forecast
FROM s GROUP BY region, substance HAVING count(*) >= 3
