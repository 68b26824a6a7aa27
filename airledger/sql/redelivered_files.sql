WITH contents AS (
  SELECT f AS file_name, list(r ORDER BY r) AS content, count(*) AS n
  FROM (SELECT source_file AS f, CAST(to_json([section, indicator, unit, code, substance, source_type, emission_type, location_level,
          region, municipal_district, municipal_formation, oktmo_code, year, value]) AS VARCHAR) AS r FROM emission_rows
        UNION ALL SELECT file_name, CAST(to_json([line]) AS VARCHAR) FROM delivery_lines)
  GROUP BY f),
known AS (SELECT c.*, d.delivered_at, d.replaces_file FROM contents c JOIN delivery_files d USING (file_name)),
firsts AS (SELECT content, arg_min(file_name, (delivered_at, file_name)) AS original_file FROM known GROUP BY content)
SELECT file_name, original_file, n AS rows FROM known JOIN firsts USING (content)
WHERE replaces_file IS NULL AND file_name <> original_file
