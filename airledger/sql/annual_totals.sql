SELECT substance, year, sum(CAST(value AS DECIMAL(38,10)))::DOUBLE AS value FROM sel WHERE substance IS NOT NULL AND year IS NOT NULL GROUP BY substance, year
