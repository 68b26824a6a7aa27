SELECT count(*) FILTER (WHERE change_pct > 0) AS growth, count(*) FILTER (WHERE change_pct < 0) AS decline, count(*) FILTER (WHERE change_pct = 0) AS stable FROM (WITH a AS (SELECT substance, year, sum(CAST(value AS DECIMAL(38,10)))::DOUBLE AS value FROM sel WHERE substance IS NOT NULL AND year IS NOT NULL GROUP BY substance, year),
p AS (SELECT *, lag(value) OVER (PARTITION BY substance ORDER BY year) AS prev FROM a),
c AS (SELECT *, CASE WHEN prev > 0 THEN (value - prev) / prev * 100 ELSE 0 END AS ch FROM p WHERE prev IS NOT NULL)
SELECT c.substance, coalesce(k.label, c.substance) AS label, c.year,
  round_even(ch * 10, 0) / 10 AS change_pct, round_even(value * 10, 0) / 10 AS tonnes,
  CASE WHEN ch > 0 THEN 'growth' WHEN ch < 0 THEN 'decline' ELSE 'unchanged' END AS trend
FROM c LEFT JOIN substance_cat k ON k.substance = c.substance)
