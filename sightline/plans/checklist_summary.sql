WITH copies AS (
    SELECT *, count(*) AS c FROM stage_observations GROUP BY ALL
)
SELECT sub_id, min(country_code) AS country_code, min(observation_date) AS observation_date,
       min(observation_time) AS observation_time, count(DISTINCT ebird_scientific_name) AS species,
       CAST(sum(c) AS BIGINT) AS rows, CAST(sum(individual_count * c) AS BIGINT) AS individuals,
       max(c) > 1 AS has_repeats
FROM copies GROUP BY sub_id
