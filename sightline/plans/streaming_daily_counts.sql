SELECT country_code, observation_date, count(*) AS sightings, CAST(sum(individual_count) AS BIGINT) AS individuals
FROM stage_observations WHERE observation_date IS NOT NULL GROUP BY ALL
