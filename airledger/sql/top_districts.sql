SELECT region, municipal_district, sum(CAST(value AS DECIMAL(38,10)))::DOUBLE AS value FROM sel WHERE region IS NOT NULL AND municipal_district IS NOT NULL GROUP BY region, municipal_district ORDER BY value DESC, region, municipal_district LIMIT 20
