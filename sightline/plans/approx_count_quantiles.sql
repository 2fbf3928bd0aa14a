WITH ranked AS (
    SELECT ebird_scientific_name, individual_count,
           row_number() OVER (PARTITION BY ebird_scientific_name ORDER BY individual_count) AS i,
           count(*) OVER (PARTITION BY ebird_scientific_name) AS n
    FROM stage_observations
)
SELECT ebird_scientific_name, any_value(n) AS sightings,
       CAST(max(individual_count) FILTER (WHERE i = ceil(0.5 * n)) AS BIGINT) AS p50,
       CAST(max(individual_count) FILTER (WHERE i = ceil(0.9 * n)) AS BIGINT) AS p90
FROM ranked GROUP BY ebird_scientific_name
