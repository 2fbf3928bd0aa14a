SELECT CAST(year(observation_date) AS INTEGER) AS year, country_code, scientific_name,
       CAST(sum(individual_count) AS BIGINT) AS individuals, count(DISTINCT sub_id) AS checklists,
       count(DISTINCT observation_date) AS days_seen
FROM observations_with_status WHERE observation_date IS NOT NULL GROUP BY ALL
