SELECT country_code, CAST(date_trunc('month', observation_date) AS DATE) AS month,
       count(DISTINCT scientific_name) AS species, count(*) AS sightings
FROM observations_with_status WHERE observation_date IS NOT NULL GROUP BY ALL
