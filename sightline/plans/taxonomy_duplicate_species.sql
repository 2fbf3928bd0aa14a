SELECT scientific_name, count(*) AS rows, count(DISTINCT family) AS families, count(DISTINCT "order") AS orders
FROM stage_taxonomy GROUP BY scientific_name HAVING count(*) >= 2
