SELECT observation_date, iucn_global_status,
       count(DISTINCT scientific_name) AS species,
       CAST(sum(individual_count) AS BIGINT) AS individuals
FROM observations_with_status
WHERE observation_date BETWEEN $as_of - 8 AND $as_of - 1
GROUP BY ALL
