SELECT region, sum(CAST(value AS DECIMAL(38,10)))::DOUBLE AS value FROM sel WHERE region IS NOT NULL GROUP BY region ORDER BY value
