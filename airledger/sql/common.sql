-- Shared steps, DuckDB dialect, over views named after the tables.
-- nulled: missing-value tokens become NULL in every text column.
-- clean: complete rows with a parsed value, without the sentinel value and
--        the CD and ND markers; a non-numeric value raises an error.
-- enriched: positive clean facts joined to the stored dimensions on their
--           keys, with each substance's name and display label.
-- sel: the enriched rows of section '1'.
WITH nulled AS (
  SELECT source_file, line_no,
    CASE WHEN section IN ({TOKENS}) THEN NULL ELSE section END AS section,
    CASE WHEN indicator IN ({TOKENS}) THEN NULL ELSE indicator END AS indicator,
    CASE WHEN unit IN ({TOKENS}) THEN NULL ELSE unit END AS unit,
    CASE WHEN code IN ({TOKENS}) THEN NULL ELSE code END AS code,
    CASE WHEN substance IN ({TOKENS}) THEN NULL ELSE substance END AS substance,
    CASE WHEN source_type IN ({TOKENS}) THEN NULL ELSE source_type END AS source_type,
    CASE WHEN emission_type IN ({TOKENS}) THEN NULL ELSE emission_type END AS emission_type,
    CASE WHEN location_level IN ({TOKENS}) THEN NULL ELSE location_level END AS location_level,
    CASE WHEN region IN ({TOKENS}) THEN NULL ELSE region END AS region,
    CASE WHEN municipal_district IN ({TOKENS}) THEN NULL ELSE municipal_district END AS municipal_district,
    CASE WHEN municipal_formation IN ({TOKENS}) THEN NULL ELSE municipal_formation END AS municipal_formation,
    CASE WHEN oktmo_code IN ({TOKENS}) THEN NULL ELSE oktmo_code END AS oktmo_code,
    CASE WHEN year IN ({TOKENS}) THEN NULL ELSE year END AS year,
    CASE WHEN value IN ({TOKENS}) THEN NULL ELSE value END AS value
  FROM emission_rows
),
complete AS (
  SELECT *, replace(value, ',', '.') AS value_text
  FROM nulled
  WHERE value IS NOT NULL AND section IS NOT NULL AND code IS NOT NULL AND substance IS NOT NULL
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(value_text, '{NUMBER}')
         THEN TRY_CAST(replace(value_text, '_', '') AS DOUBLE)
         WHEN regexp_full_match(value_text, '{NAN}') THEN CAST('nan' AS DOUBLE)
         ELSE error('value is not a number: ' || value) END AS v,
    CASE WHEN regexp_full_match(year, '{NUMBER}')
         THEN TRY_CAST(trunc(TRY_CAST(replace(year, '_', '') AS DOUBLE)) AS INTEGER) END AS year_int
  FROM complete
),
clean AS (
  SELECT source_file, line_no, section, code, substance, oktmo_code, year_int AS year,
         CASE WHEN isnan(v) THEN NULL ELSE v END AS value,
         indicator, source_type, region, municipal_district, municipal_formation
  FROM typed
  WHERE v <> 9999999999 AND substance NOT IN ('CD', 'ND')
),
types AS (
  SELECT substance, list(DISTINCT source_type ORDER BY source_type) AS types
  FROM substance_types
  WHERE source_type IS NOT NULL AND source_type <> ''
  GROUP BY substance
),
labels AS (
  SELECT substance, types[1] AS substance_name,
         CASE WHEN len(types) = 1 THEN types[1]
              ELSE substance || ' (' || array_to_string(types, ', ') || ')' END AS substance_display
  FROM types
),
enriched AS (
  SELECT f.source_file, f.line_no, f.section, f.code, f.substance, f.value, f.oktmo_code, f.year,
         i.indicator, l.region, l.municipal_district, l.municipal_formation,
         coalesce(b.substance_name, f.substance) AS substance_name,
         coalesce(b.substance_display, f.substance) AS substance_display
  FROM clean f
  LEFT JOIN indicator_codes i ON i.code = f.code
  LEFT JOIN location_codes l ON l.oktmo_code = f.oktmo_code
  LEFT JOIN labels b ON b.substance = f.substance
  WHERE f.value > 0
),
sel AS (SELECT * FROM enriched WHERE section = '1'),
type_counts AS (
  SELECT substance, source_type, count(*) AS n
  FROM substance_types
  WHERE source_type IS NOT NULL AND source_type <> ''
  GROUP BY substance, source_type
),
ranked_types AS (
  SELECT substance, list(source_type ORDER BY n DESC, source_type) AS types
  FROM type_counts GROUP BY substance
),
substance_cat AS (
  SELECT substance,
         CASE WHEN len(types) = 1 THEN types[1]
              ELSE substance || ' (' || array_to_string(types[1:2], ', ')
                   || CASE WHEN len(types) > 2 THEN '...' ELSE '' END || ')' END AS label
  FROM ranked_types
  UNION ALL
  SELECT DISTINCT c.substance, c.substance
  FROM clean c
  WHERE c.substance NOT IN (SELECT substance FROM ranked_types)
),
code_cat AS (
  SELECT code, list(DISTINCT indicator ORDER BY indicator) AS indicators
  FROM indicator_codes
  WHERE code IS NOT NULL AND code <> '' AND indicator IS NOT NULL
  GROUP BY code
),
code_labels AS (
  SELECT code, indicators,
         code || ' - ' || array_to_string(indicators[1:2], '; ')
         || CASE WHEN len(indicators) > 2 THEN '...' ELSE '' END AS label
  FROM code_cat
)
