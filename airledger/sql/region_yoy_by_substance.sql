WITH a AS (SELECT region, substance, year, sum(CAST(value AS DECIMAL(38,10)))::DOUBLE AS value FROM enriched
  WHERE region IS NOT NULL AND substance IS NOT NULL AND year IS NOT NULL GROUP BY region, substance, year),
p AS (SELECT *, lag(value) OVER (PARTITION BY region, substance ORDER BY year) AS prev FROM a),
c AS (SELECT *, CASE WHEN prev > 0 THEN (value - prev) / prev * 100 ELSE 0 END AS ch FROM p WHERE prev IS NOT NULL)
SELECT region, substance, year, value, round_even(ch * 10, 0) / 10 AS change_pct,
  CASE WHEN ch > 0 THEN 'growth' WHEN ch < 0 THEN 'decline' ELSE 'unchanged' END AS trend FROM c
