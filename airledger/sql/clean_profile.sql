SELECT min(year) AS min_year, max(year) AS max_year, count(DISTINCT substance) AS substances FROM clean
