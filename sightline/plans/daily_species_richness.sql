SELECT country_code, observation_date, count(DISTINCT scientific_name) AS species,
       count(*) FILTER (WHERE scientific_name IS NULL) AS unresolved_rows,
       count(DISTINCT sub_id) AS checklists, CAST(sum(individual_count) AS BIGINT) AS individuals
FROM observations_with_status WHERE observation_date IS NOT NULL GROUP BY ALL
