SELECT * FROM enriched WHERE section = '1' AND year IN (2020, 2021, 2022)
