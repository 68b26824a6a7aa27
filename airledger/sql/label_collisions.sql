SELECT label, list(substance ORDER BY substance) AS substances, max(substance) AS chosen
FROM substance_cat GROUP BY label HAVING count(*) >= 2
