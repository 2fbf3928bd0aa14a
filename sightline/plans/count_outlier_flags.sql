WITH ranked AS (
    SELECT ebird_scientific_name, individual_count,
           row_number() OVER (PARTITION BY ebird_scientific_name ORDER BY individual_count) AS i,
           count(*) OVER (PARTITION BY ebird_scientific_name) AS n
    FROM stage_observations
),
medians AS (
    SELECT ebird_scientific_name, max(individual_count) FILTER (WHERE i = ceil(n / 2)) AS m
    FROM ranked GROUP BY ebird_scientific_name
)
SELECT s.sub_id, s.country_code, s.ebird_scientific_name, s.observation_date, s.individual_count,
       CAST(m.m AS BIGINT) AS species_median, s.is_validated
FROM stage_observations s JOIN medians m ON s.ebird_scientific_name IS NOT DISTINCT FROM m.ebird_scientific_name
WHERE s.individual_count > 10 * greatest(m.m, 1)
