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
copies AS (SELECT file_name, original_file FROM known JOIN firsts USING (content) WHERE replaces_file IS NULL AND file_name <> original_file),
plain AS (
  SELECT oktmo_code, lower(trim(regexp_replace(nfc_normalize(municipal_formation), ' +', ' ', 'g'), ' ')) AS f,
    lower(trim(regexp_replace(nfc_normalize(municipal_district), ' +', ' ', 'g'), ' ')) AS d,
    lower(trim(regexp_replace(nfc_normalize(region), ' +', ' ', 'g'), ' ')) AS r
  FROM location_codes WHERE oktmo_code IS NOT NULL),
single AS (SELECT f, d, r, min(oktmo_code) AS found FROM plain GROUP BY f, d, r HAVING count(DISTINCT oktmo_code) = 1),
facts AS (
  SELECT section, year, CAST(value AS DECIMAL(38,10)) AS v, region,
    CASE WHEN oktmo_code IN (SELECT oktmo_code FROM plain) THEN oktmo_code
      WHEN regexp_full_match(oktmo_code, '[0-9]{1,7}') AND lpad(oktmo_code, 8, '0') IN (SELECT oktmo_code FROM plain) THEN lpad(oktmo_code, 8, '0') END AS own,
    lower(trim(regexp_replace(nfc_normalize(municipal_formation), ' +', ' ', 'g'), ' ')) AS f,
    lower(trim(regexp_replace(nfc_normalize(municipal_district), ' +', ' ', 'g'), ' ')) AS d,
    lower(trim(regexp_replace(nfc_normalize(region), ' +', ' ', 'g'), ' ')) AS r
  FROM clean
  WHERE source_file NOT IN (SELECT f FROM succ) AND source_file NOT IN (SELECT file_name FROM copies)
    AND source_file NOT IN (SELECT original_file FROM copies WHERE file_name IN (SELECT f FROM succ)) AND value > 0 AND year IS NOT NULL),
regions AS (SELECT oktmo_code, region FROM location_codes WHERE oktmo_code IS NOT NULL AND region IS NOT NULL GROUP BY oktmo_code, region
  QUALIFY row_number() OVER (PARTITION BY oktmo_code ORDER BY count(*) DESC, region) = 1),
corrected AS (
  SELECT t.section, t.year, g.region, sum(t.v)::DOUBLE AS value, count(*) AS n
  FROM facts t LEFT JOIN single s ON t.own IS NULL AND t.region IS NOT NULL AND t.f IS NOT DISTINCT FROM s.f AND t.d IS NOT DISTINCT FROM s.d AND t.r IS NOT DISTINCT FROM s.r
  JOIN regions g ON g.oktmo_code = coalesce(t.own, s.found) GROUP BY t.section, t.year, g.region),
reported AS (SELECT section, year, region, sum(CAST(value AS DECIMAL(38,10)))::DOUBLE AS value, count(*) AS n
  FROM enriched WHERE year IS NOT NULL AND region IS NOT NULL GROUP BY section, year, region)
SELECT section, year, region, coalesce(c.value, 0) AS value, coalesce(c.n, 0) AS rows, coalesce(r.value, 0) AS reported_value, coalesce(r.n, 0) AS reported_rows
FROM corrected c FULL JOIN reported r USING (section, year, region)
