SELECT country_code, CAST(date_trunc('month', observation_date) AS DATE) AS month, iucn_global_status,
       count(DISTINCT scientific_name) AS species, count(DISTINCT sub_id) AS checklists,
       CAST(sum(individual_count) AS BIGINT) AS individuals
FROM observations_with_status WHERE observation_date IS NOT NULL GROUP BY ALL
