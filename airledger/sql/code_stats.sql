SELECT code, round_even(t * 10, 0) / 10 AS total, round_even(m * 10, 0) / 10 AS mean,
  round_even(md * 10, 0) / 10 AS median, round_even(mx * 10, 0) / 10 AS maximum FROM (
  SELECT code, sum(CAST(tonnes AS DECIMAL(38,10)))::DOUBLE AS t, sum(CAST(tonnes AS DECIMAL(38,10)))::DOUBLE / count(*) AS m,
         median(tonnes) AS md, max(tonnes) AS mx
  FROM (SELECT region, code, indicator, substance, substance_display, year, round_even(s * 100, 0) / 100 AS tonnes, round_even(s / 1000 * 1000, 0) / 1000 AS kilotonnes FROM (
  SELECT region, code, indicator, substance, substance_display, year, sum(CAST(value AS DECIMAL(38,10)))::DOUBLE AS s FROM sel WHERE region IS NOT NULL AND code IS NOT NULL AND indicator IS NOT NULL AND substance IS NOT NULL AND substance_display IS NOT NULL AND year IS NOT NULL GROUP BY region, code, indicator, substance, substance_display, year)) d GROUP BY code)
