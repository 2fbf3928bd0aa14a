WITH f AS (
    SELECT *, CASE WHEN ebird_scientific_name LIKE '% sp.' THEN 'genus_only'
                   WHEN contains(ebird_scientific_name, '/') THEN 'slash'
                   WHEN contains(ebird_scientific_name, ' x ') THEN 'hybrid' END AS form
    FROM stage_observations
)
SELECT country_code, form, ebird_scientific_name, count(*) AS sightings,
       CAST(sum(individual_count) AS BIGINT) AS individuals
FROM f WHERE form IS NOT NULL GROUP BY ALL
