WITH dates AS (SELECT CAST(unnest(generate_series($first, $last, INTERVAL 1 DAY)) AS DATE) AS as_of),
grouped AS (
    SELECT country_code, country_name, region_name, "order", family, genus, common_name,
           scientific_name, iucn_global_status, iucn_regional_status, observation_date, time_of_day,
           CAST(sum(individual_count) AS BIGINT) AS total_individuals,
           count(DISTINCT sub_id) AS checklists
    FROM observations_with_status WHERE observation_date IS NOT NULL
    GROUP BY ALL
),
totals AS (
    SELECT observation_date, CAST(sum(total_individuals) AS BIGINT) AS total_birds_observed FROM grouped GROUP BY ALL
)
SELECT d.as_of, g.country_code, g.country_name, g.region_name, g."order", g.family, g.genus, g.common_name,
       g.scientific_name, g.iucn_global_status, g.iucn_regional_status, g.observation_date, g.time_of_day,
       g.total_individuals,
       (sign(g.total_individuals) * ((200 * abs(g.total_individuals) + g.checklists) // (2 * g.checklists)) / 100.0)::DOUBLE
           AS individuals_per_checklist,
       t.total_birds_observed
FROM dates d JOIN grouped g ON g.observation_date BETWEEN d.as_of - 8 AND d.as_of - 1
JOIN totals t ON t.observation_date = g.observation_date
