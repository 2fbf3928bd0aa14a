SELECT scientific_name, iucn_global_status, iucn_regional_status, count(*) AS sightings,
       count(DISTINCT country_code) AS countries, CAST(sum(individual_count) AS BIGINT) AS individuals
FROM observations_with_status
WHERE region_name = 'Europe' AND iucn_global_status <> iucn_regional_status
GROUP BY ALL
