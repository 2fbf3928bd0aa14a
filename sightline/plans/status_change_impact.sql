WITH snapshots AS (
    SELECT 'old' AS side, * FROM assessments
    UNION ALL
    SELECT 'new', * FROM flattened_assessments
),
codes AS (
    SELECT side, taxon_scientific_name AS name, scopes,
           max(CASE WHEN red_list_category_code = 'LR/lc' THEN 'LC'
                    WHEN red_list_category_code IN ('LR/nt', 'LR/cd', 'nt', 'T') THEN 'NT'
                    WHEN red_list_category_code = 'NR' THEN 'NE'
                    ELSE red_list_category_code END) AS code
    FROM snapshots WHERE latest GROUP BY ALL
),
both_versions AS (
    SELECT o.*, s.side,
           coalesce(g.code, 'Missing data') AS world,
           coalesce(CASE WHEN o.region_name = 'Europe' THEN coalesce(e.code, m.code, g.code) ELSE g.code END, 'Missing data') AS regional
    FROM (SELECT row_number() OVER () AS id, * FROM observations_with_taxonomy) o
    CROSS JOIN (VALUES ('old'), ('new')) s(side)
    LEFT JOIN codes g ON g.side = s.side AND g.name = o.scientific_name AND g.scopes = 'Global'
    LEFT JOIN codes e ON e.side = s.side AND e.name = o.scientific_name AND e.scopes = 'Europe'
    LEFT JOIN codes m ON m.side = s.side AND m.name = o.scientific_name AND m.scopes = 'Mediterranean'
),
compared AS (
    SELECT id, any_value(country_code) AS country_code, any_value(scientific_name) AS scientific_name, any_value(sub_id) AS sub_id,
           any_value(individual_count) AS individual_count, any_value(observation_date) AS observation_date,
           max(world) FILTER (side = 'old') AS old_global_status, max(world) FILTER (side = 'new') AS new_global_status,
           max(regional) FILTER (side = 'old') AS old_regional_status, max(regional) FILTER (side = 'new') AS new_regional_status
    FROM both_versions GROUP BY id
)
SELECT country_code, scientific_name, old_global_status, new_global_status, old_regional_status, new_regional_status,
       count(*) AS sightings, count(DISTINCT sub_id) AS checklists, sum(individual_count) AS individuals, max(observation_date) AS last_date
FROM compared
WHERE (SELECT complete FROM fetch_complete)
  AND (old_global_status <> new_global_status OR old_regional_status <> new_regional_status)
GROUP BY ALL
