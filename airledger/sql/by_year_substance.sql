SELECT year, substance_display, sum(CAST(value AS DECIMAL(38,10)))::DOUBLE AS value FROM sel WHERE year IS NOT NULL AND substance_display IS NOT NULL GROUP BY year, substance_display
