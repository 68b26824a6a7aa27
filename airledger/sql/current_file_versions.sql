WITH RECURSIVE
edges AS (SELECT y.file_name AS y, y.delivered_at AS y_at, x.file_name AS x FROM delivery_files y JOIN delivery_files x
  ON y.replaces_file = x.file_name AND y.delivered_at > x.delivered_at),
chosen AS (SELECT x, arg_max(y, (y_at, y)) AS s FROM edges GROUP BY x),
succ AS (SELECT x AS f, s FROM chosen
  UNION ALL SELECT e.y, c.s FROM edges e JOIN chosen c ON c.x = e.x WHERE e.y <> c.s AND e.y NOT IN (SELECT x FROM chosen)),
walk(file_name, cur, hops) AS (
  SELECT file_name, file_name, 0 FROM delivery_files
  UNION ALL SELECT w.file_name, s.s, w.hops + 1 FROM walk w JOIN succ s ON s.f = w.cur)
SELECT file_name, arg_max(cur, hops) AS current_file, CAST(max(hops) AS INTEGER) AS hops, max(hops) = 0 AS is_current
FROM walk GROUP BY file_name
