SELECT substance, source_type FROM (
  SELECT substance, source_type, row_number() OVER (PARTITION BY substance ORDER BY source_file, line_no) AS rn FROM clean
) WHERE rn = 1
