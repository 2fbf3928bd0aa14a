WITH g AS (
    SELECT scientific_name, time_of_day, count(*) AS sightings, CAST(sum(individual_count) AS BIGINT) AS individuals
    FROM observations_with_status GROUP BY ALL
)
SELECT scientific_name, time_of_day, sightings, individuals,
       sightings / sum(sightings) OVER (PARTITION BY scientific_name) AS share
FROM g
