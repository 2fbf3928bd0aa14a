SELECT scopes, red_list_category_code, count(DISTINCT scientific_name) AS species, count(*) AS assessments
FROM stage_assessments GROUP BY ALL
