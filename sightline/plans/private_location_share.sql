SELECT country_code, count(DISTINCT sub_id) AS checklists,
       count(DISTINCT CASE WHEN is_location_private THEN sub_id END) AS private_checklists,
       count(DISTINCT CASE WHEN is_location_private THEN sub_id END) / count(DISTINCT sub_id) AS share
FROM stage_observations GROUP BY country_code
