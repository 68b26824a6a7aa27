SELECT DISTINCT facet, value FROM (
  SELECT 'section' AS facet, section AS value FROM enriched
  UNION ALL SELECT 'year', CAST(year AS VARCHAR) FROM enriched
  UNION ALL SELECT 'region', region FROM enriched
  UNION ALL SELECT 'substance', substance FROM enriched
  UNION ALL SELECT 'code', code FROM enriched
) WHERE value IS NOT NULL
