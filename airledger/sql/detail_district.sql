SELECT region, municipal_district, code, indicator, substance, substance_display, year, round_even(s * 100, 0) / 100 AS tonnes, round_even(s / 1000 * 1000, 0) / 1000 AS kilotonnes FROM (
  SELECT region, municipal_district, code, indicator, substance, substance_display, year, sum(CAST(value AS DECIMAL(38,10)))::DOUBLE AS s FROM sel WHERE region IS NOT NULL AND municipal_district IS NOT NULL AND code IS NOT NULL AND indicator IS NOT NULL AND substance IS NOT NULL AND substance_display IS NOT NULL AND year IS NOT NULL GROUP BY region, municipal_district, code, indicator, substance, substance_display, year)
