WITH win AS (
    SELECT * FROM observations_with_status
    WHERE observation_date BETWEEN $as_of - 8 AND $as_of - 1
),
grouped AS (
    SELECT country_code, country_name, region_name, "order", family, genus, common_name,
           scientific_name, iucn_global_status, iucn_regional_status, observation_date, time_of_day,
           CAST(sum(individual_count) AS BIGINT) AS total_individuals,
           count(DISTINCT sub_id) AS checklists
    FROM win
    GROUP BY ALL
)
SELECT country_code, country_name, region_name, "order", family, genus, common_name,
       scientific_name, iucn_global_status, iucn_regional_status, observation_date, time_of_day,
       total_individuals,
       CASE WHEN checklists = 0 THEN NULL
            ELSE sign(total_individuals) * ((200 * abs(total_individuals) + checklists) // (2 * checklists)) / 100.0
       END::DOUBLE AS individuals_per_checklist,
       CAST(sum(total_individuals) OVER (PARTITION BY observation_date) AS BIGINT) AS total_birds_observed
FROM grouped
