WITH s AS (SELECT oktmo_code, substance, min(year) AS first_year, max(year) AS last_year, list(DISTINCT year) AS present
  FROM clean WHERE oktmo_code IS NOT NULL AND year IS NOT NULL GROUP BY oktmo_code, substance),
m AS (SELECT oktmo_code, substance, first_year, last_year,
  list_sort(list_filter(CASE WHEN last_year - first_year >= 2 THEN range(first_year + 1, last_year)::BIGINT[] ELSE []::BIGINT[] END, lambda y: NOT list_contains(present, y))) AS missing_years FROM s)
SELECT * FROM m WHERE len(missing_years) > 0
