WITH copies AS (
    SELECT *, count(*) AS c FROM stage_observations GROUP BY ALL
),
lists AS (
    SELECT sub_id, min(country_code) AS country_code, min(observation_date) AS observation_date,
           count(DISTINCT ebird_scientific_name) AS species, sum(individual_count * c) AS individuals
    FROM copies GROUP BY sub_id
)
SELECT country_code, observation_date, count(*) AS checklists, avg(species) AS avg_species,
       max(species) AS max_species, CAST(sum(individuals) AS BIGINT) AS individuals
FROM lists WHERE observation_date IS NOT NULL GROUP BY ALL
