SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lng,
       CAST(date_trunc('week', observation_date) AS DATE) AS week_start,
       count(*) AS sightings, count(DISTINCT sub_id) AS checklists,
       count(DISTINCT ebird_scientific_name) AS species, CAST(sum(individual_count) AS BIGINT) AS individuals
FROM stage_observations
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND observation_date IS NOT NULL
GROUP BY ALL
