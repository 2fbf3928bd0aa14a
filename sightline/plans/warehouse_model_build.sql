SELECT 'stage_observations' AS model, 'staging' AS layer, count(*) AS row_count FROM stage_observations
UNION ALL SELECT 'stage_assessments', 'staging', count(*) FROM stage_assessments
UNION ALL SELECT 'stage_taxonomy', 'staging', count(*) FROM stage_taxonomy
UNION ALL SELECT 'stage_crosswalk', 'staging', count(*) FROM stage_crosswalk
UNION ALL SELECT 'status_by_scope', 'intermediate', count(*) FROM status_by_scope
UNION ALL SELECT 'observations_with_taxonomy', 'intermediate', count(*) FROM observations_with_taxonomy
UNION ALL SELECT 'observations_with_status', 'intermediate', count(*) FROM observations_with_status
UNION ALL SELECT 'weekly_summary', 'mart', count(*) FROM (
    SELECT 1 FROM observations_with_status WHERE observation_date BETWEEN $as_of - 8 AND $as_of - 1
    GROUP BY country_code, country_name, region_name, "order", family, genus, common_name,
             scientific_name, iucn_global_status, iucn_regional_status, observation_date, time_of_day)
