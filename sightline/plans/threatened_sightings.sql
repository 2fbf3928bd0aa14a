SELECT country_code, observation_date, scientific_name, iucn_global_status, iucn_regional_status,
       count(*) AS sightings, count(DISTINCT sub_id) AS checklists,
       CAST(sum(individual_count) AS BIGINT) AS individuals
FROM observations_with_status
WHERE observation_date IS NOT NULL
  AND (iucn_global_status IN ('VU', 'EN', 'CR') OR iucn_regional_status IN ('VU', 'EN', 'CR'))
GROUP BY ALL
