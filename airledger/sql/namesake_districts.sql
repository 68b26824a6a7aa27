SELECT municipal_district, count(DISTINCT region) AS regions, list(DISTINCT region ORDER BY region) AS region_list
FROM location_codes WHERE municipal_district IS NOT NULL AND region IS NOT NULL
GROUP BY municipal_district HAVING count(DISTINCT region) >= 2
