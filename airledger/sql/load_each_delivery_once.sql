WITH RECURSIVE
edges AS (SELECT y.file_name AS y, y.delivered_at AS y_at, x.file_name AS x FROM delivery_files y JOIN delivery_files x
  ON y.replaces_file = x.file_name AND y.delivered_at > x.delivered_at),
chosen AS (SELECT x, arg_max(y, (y_at, y)) AS s FROM edges GROUP BY x),
succ AS (SELECT x AS f, s FROM chosen
  UNION ALL SELECT e.y, c.s FROM edges e JOIN chosen c ON c.x = e.x WHERE e.y <> c.s AND e.y NOT IN (SELECT x FROM chosen)),
walk(file_name, cur, hops) AS (
  SELECT file_name, file_name, 0 FROM delivery_files
  UNION ALL SELECT w.file_name, s.s, w.hops + 1 FROM walk w JOIN succ s ON s.f = w.cur),
contents AS (
  SELECT f AS file_name, list(r ORDER BY r) AS content, count(*) AS n
  FROM (SELECT source_file AS f, CAST(to_json([section, indicator, unit, code, substance, source_type, emission_type, location_level,
          region, municipal_district, municipal_formation, oktmo_code, year, value]) AS VARCHAR) AS r FROM emission_rows
        UNION ALL SELECT file_name, CAST(to_json([line]) AS VARCHAR) FROM delivery_lines)
  GROUP BY f),
known AS (SELECT c.*, d.delivered_at, d.replaces_file FROM contents c JOIN delivery_files d USING (file_name)),
firsts AS (SELECT content, arg_min(file_name, (delivered_at, file_name)) AS original_file FROM known GROUP BY content),
copies AS (SELECT file_name, original_file FROM known JOIN firsts USING (content) WHERE replaces_file IS NULL AND file_name <> original_file)
SELECT source_file, line_no, section, code, substance, oktmo_code, year, value FROM clean
WHERE source_file NOT IN (SELECT f FROM succ) AND source_file NOT IN (SELECT file_name FROM copies)
  AND source_file NOT IN (SELECT original_file FROM copies WHERE file_name IN (SELECT f FROM succ))
