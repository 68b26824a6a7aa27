WITH g AS (SELECT region, substance_display, sum(CAST(value AS DECIMAL(38,10))) AS value FROM (SELECT * FROM enriched WHERE section = '1' AND year = (SELECT max(year) FROM enriched))
  WHERE region IS NOT NULL AND substance_display IS NOT NULL GROUP BY region, substance_display),
t AS (SELECT region FROM g GROUP BY region ORDER BY sum(value) DESC, region LIMIT 15)
SELECT region, substance_display, value::DOUBLE AS value FROM g WHERE region IN (SELECT region FROM t)
