WITH d AS (
    SELECT ebird_scientific_name, count(*) AS mappings, count(DISTINCT scientific_name) AS targets
    FROM crosswalk WHERE ebird_scientific_name IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
),
s AS (SELECT ebird_scientific_name, count(*) AS n FROM stage_observations GROUP BY ALL)
SELECT d.ebird_scientific_name, d.mappings, d.targets, CAST(coalesce(s.n, 0) AS BIGINT) AS sightings,
       CAST(coalesce(s.n, 0) * (d.mappings - 1) AS BIGINT) AS extra_rows
FROM d LEFT JOIN s ON d.ebird_scientific_name = s.ebird_scientific_name
