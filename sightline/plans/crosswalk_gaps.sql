SELECT ebird_scientific_name, min(common_name) AS common_name, count(*) AS sightings,
       count(DISTINCT sub_id) AS checklists, CAST(sum(individual_count) AS BIGINT) AS individuals,
       min(observation_date) AS first_date, max(observation_date) AS last_date
FROM stage_observations
WHERE ebird_scientific_name IS NOT NULL
  AND ebird_scientific_name NOT IN (SELECT ebird_scientific_name FROM crosswalk WHERE ebird_scientific_name IS NOT NULL)
GROUP BY ebird_scientific_name
