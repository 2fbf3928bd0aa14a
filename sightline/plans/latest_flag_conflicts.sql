SELECT taxon_scientific_name, scopes, count(*) AS latest_rows,
       coalesce(list_sort(list_distinct(list(red_list_category_code) FILTER (WHERE red_list_category_code IS NOT NULL))), []) AS codes,
       coalesce(list_sort(list_distinct(list(year_published) FILTER (WHERE year_published IS NOT NULL))), []) AS years
FROM assessments WHERE latest GROUP BY ALL HAVING count(*) >= 2
