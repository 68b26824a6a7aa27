SELECT n.source_file,
       count(*) AS rows_read,
       count(*) FILTER (WHERE value IS NOT NULL AND section IS NOT NULL AND code IS NOT NULL AND substance IS NOT NULL) AS rows_complete,
       (SELECT count(*) FROM clean c WHERE c.source_file = n.source_file) AS rows_clean
FROM nulled n GROUP BY n.source_file
