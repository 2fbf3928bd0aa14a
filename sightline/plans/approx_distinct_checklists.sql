SELECT country_code, observation_date, count(DISTINCT sub_id) AS checklists
FROM stage_observations WHERE observation_date IS NOT NULL GROUP BY ALL
