WITH norm_old AS (
    SELECT taxon_scientific_name, scopes,
           max(CASE WHEN red_list_category_code = 'LR/lc' THEN 'LC'
                    WHEN red_list_category_code IN ('LR/nt', 'LR/cd', 'nt', 'T') THEN 'NT'
                    WHEN red_list_category_code = 'NR' THEN 'NE'
                    ELSE red_list_category_code END) AS code
    FROM assessments WHERE latest AND scopes IS NOT NULL GROUP BY ALL
),
new_rows AS (SELECT * FROM flattened_assessments WHERE (SELECT complete FROM fetch_complete)),
norm_new AS (
    SELECT taxon_scientific_name, scopes,
           max(CASE WHEN red_list_category_code = 'LR/lc' THEN 'LC'
                    WHEN red_list_category_code IN ('LR/nt', 'LR/cd', 'nt', 'T') THEN 'NT'
                    WHEN red_list_category_code = 'NR' THEN 'NE'
                    ELSE red_list_category_code END) AS code
    FROM new_rows WHERE latest AND scopes IS NOT NULL GROUP BY ALL
),
old_k AS (SELECT *, true AS present FROM norm_old),
new_k AS (SELECT *, true AS present FROM norm_new)
SELECT coalesce(o.taxon_scientific_name, n.taxon_scientific_name) AS taxon_scientific_name,
       coalesce(o.scopes, n.scopes) AS scopes,
       CASE WHEN o.present IS NULL THEN 'added' WHEN n.present IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.code AS old_code, n.code AS new_code
FROM old_k o FULL OUTER JOIN new_k n
  ON o.taxon_scientific_name = n.taxon_scientific_name AND o.scopes = n.scopes
WHERE o.code IS DISTINCT FROM n.code AND (SELECT complete FROM fetch_complete)
