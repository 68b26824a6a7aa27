SELECT section, year, region, sum(CAST(value AS DECIMAL(38,10)))::DOUBLE AS value, count(*) AS rows
FROM enriched WHERE section IS NOT NULL AND year IS NOT NULL AND region IS NOT NULL GROUP BY section, year, region
