WITH series AS (SELECT section, region, year, oktmo_code, code, substance, sum(CAST(value AS DECIMAL(38,10))) AS v
  FROM enriched WHERE region IS NOT NULL AND year IS NOT NULL GROUP BY ALL),
years AS (SELECT section, region, year, lag(year) OVER (PARTITION BY section, region ORDER BY year) AS prev_year
  FROM (SELECT DISTINCT section, region, year FROM series)),
now AS (SELECT y.prev_year, s.* FROM years y JOIN series s USING (section, region, year) WHERE prev_year IS NOT NULL),
before AS (SELECT y.year AS this_year, s.* FROM years y JOIN series s ON s.section = y.section AND s.region = y.region AND s.year = y.prev_year),
both_years AS (SELECT coalesce(n.section, b.section) AS section, coalesce(n.region, b.region) AS region, coalesce(n.year, b.this_year) AS year,
    coalesce(n.prev_year, b.year) AS prev_year, n.v AS n, b.v AS b
  FROM now n FULL JOIN before b ON (n.section, n.region, n.year, n.oktmo_code, n.code, n.substance) = (b.section, b.region, b.this_year, b.oktmo_code, b.code, b.substance)),
sums AS (SELECT section, region, year, prev_year, coalesce(sum(b) FILTER (n IS NOT NULL), 0)::DOUBLE AS kept_before,
    coalesce(sum(n) FILTER (b IS NOT NULL), 0)::DOUBLE AS kept_now, coalesce(sum(b) FILTER (n IS NULL), 0)::DOUBLE AS ended,
    coalesce(sum(n) FILTER (b IS NULL), 0)::DOUBLE AS started
  FROM both_years GROUP BY ALL)
SELECT section, region, year, prev_year, kept_before, kept_now, ended, started,
  CASE WHEN kept_before > 0 THEN round_even((kept_now - kept_before) / kept_before * 100, 1) ELSE 0 END AS change_pct FROM sums
