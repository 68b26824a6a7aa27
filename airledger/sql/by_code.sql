SELECT code, indicator, sum(CAST(value AS DECIMAL(38,10)))::DOUBLE AS value FROM sel WHERE code IS NOT NULL AND indicator IS NOT NULL GROUP BY code, indicator ORDER BY value DESC
