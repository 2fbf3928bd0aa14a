WITH dated AS (
    SELECT taxon_scientific_name AS name, scopes, CAST(year_published AS INTEGER) AS year,
           max(CASE WHEN red_list_category_code = 'LR/lc' THEN 'LC'
                    WHEN red_list_category_code IN ('LR/nt', 'LR/cd', 'nt', 'T') THEN 'NT'
                    WHEN red_list_category_code = 'NR' THEN 'NE'
                    ELSE red_list_category_code END) AS code
    FROM assessments
    WHERE regexp_full_match(year_published, '[0-9]{4}') AND red_list_category_code IS NOT NULL
    GROUP BY ALL
),
moments AS (SELECT DISTINCT scientific_name AS name, year(observation_date) AS seen FROM observations_with_status),
held AS (
    SELECT m.name, m.seen, d.scopes, arg_max(d.code, d.year) AS code
    FROM moments m JOIN dated d ON d.name = m.name AND d.year <= m.seen GROUP BY ALL
)
SELECT o.* EXCLUDE (iucn_global_status, iucn_regional_status),
       coalesce(g.code, 'Missing data') AS iucn_global_status,
       coalesce(CASE WHEN o.region_name = 'Europe' THEN coalesce(e.code, m.code, g.code) ELSE g.code END, 'Missing data') AS iucn_regional_status
FROM observations_with_status o
LEFT JOIN held g ON g.name = o.scientific_name AND g.seen = year(o.observation_date) AND g.scopes = 'Global'
LEFT JOIN held e ON e.name = o.scientific_name AND e.seen = year(o.observation_date) AND e.scopes = 'Europe'
LEFT JOIN held m ON m.name = o.scientific_name AND m.seen = year(o.observation_date) AND m.scopes = 'Mediterranean'
