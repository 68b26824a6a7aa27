WITH ks AS (SELECT CAST(unnest(range(min(year(delivered_at)), max(year(delivered_at)) + 1)) AS INTEGER) AS k FROM delivery_files),
edges AS (SELECT y.file_name AS y, y.delivered_at AS y_at, x.file_name AS x FROM delivery_files y JOIN delivery_files x
  ON y.replaces_file = x.file_name AND y.delivered_at > x.delivered_at),
chosen AS (SELECT k, x, arg_max(y, (y_at, y)) AS s FROM edges, ks WHERE year(y_at) <= k GROUP BY k, x),
gone AS (SELECT k, x AS f FROM chosen UNION
  SELECT c.k, e.y FROM edges e JOIN chosen c ON c.x = e.x WHERE year(e.y_at) <= c.k AND e.y <> c.s),
standing AS (SELECT k, file_name FROM ks JOIN delivery_files ON year(delivered_at) <= k WHERE (k, file_name) NOT IN (SELECT (k, f) FROM gone))
SELECT k AS known_by, year, count(*) AS rows, sum(CAST(value AS DECIMAL(38,10)))::DOUBLE AS value
FROM standing JOIN clean ON source_file = file_name WHERE value > 0 AND year IS NOT NULL GROUP BY k, year
