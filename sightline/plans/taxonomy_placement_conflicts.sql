SELECT 'genus' AS level, genus AS name, list_sort(list_distinct(list(family))) AS parents,
       count(DISTINCT scientific_name) AS species
FROM stage_taxonomy WHERE genus IS NOT NULL GROUP BY genus HAVING count(DISTINCT family) >= 2
UNION ALL
SELECT 'family', family, list_sort(list_distinct(list("order"))), count(DISTINCT scientific_name)
FROM stage_taxonomy GROUP BY family HAVING count(DISTINCT "order") >= 2
