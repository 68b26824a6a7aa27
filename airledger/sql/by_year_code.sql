SELECT year, code, indicator, sum(CAST(value AS DECIMAL(38,10)))::DOUBLE AS value FROM sel WHERE year IS NOT NULL AND code IS NOT NULL AND indicator IS NOT NULL GROUP BY year, code, indicator
