WITH g AS (
    SELECT taxon_scientific_name, scopes, year_published,
           coalesce(list_sort(list_distinct(list(CASE WHEN red_list_category_code = 'LR/lc' THEN 'LC'
                    WHEN red_list_category_code IN ('LR/nt', 'LR/cd', 'nt', 'T') THEN 'NT'
                    WHEN red_list_category_code = 'NR' THEN 'NE'
                    ELSE red_list_category_code END)
                FILTER (WHERE red_list_category_code IS NOT NULL))), []) AS codes,
           coalesce(bool_or(latest), false) AS any_latest
    FROM assessments GROUP BY ALL
)
SELECT g.*,
       CASE WHEN g.year_published IS NOT NULL THEN
           (SELECT max(h.year_published) FROM g h
            WHERE h.taxon_scientific_name IS NOT DISTINCT FROM g.taxon_scientific_name
              AND h.scopes IS NOT DISTINCT FROM g.scopes AND h.year_published < g.year_published)
       END AS previous_year
FROM g
