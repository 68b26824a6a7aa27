SELECT region, year, sum(CAST(value AS DECIMAL(38,10)))::DOUBLE AS value, count(*) AS rows
FROM enriched WHERE region IS NOT NULL AND year IS NOT NULL GROUP BY region, year
