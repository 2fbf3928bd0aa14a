WITH cur AS (
    SELECT country_code, scientific_name, sum(individual_count) AS v FROM observations_with_status
    WHERE observation_date BETWEEN $as_of - 8 AND $as_of - 1 GROUP BY ALL
),
prev AS (
    SELECT country_code, scientific_name, sum(individual_count) AS v FROM observations_with_status
    WHERE observation_date BETWEEN $as_of - 16 AND $as_of - 9 GROUP BY ALL
),
j AS (
    SELECT coalesce(c.country_code, p.country_code) AS country_code,
           coalesce(c.scientific_name, p.scientific_name) AS scientific_name,
           CAST(coalesce(c.v, 0) AS BIGINT) AS current, CAST(coalesce(p.v, 0) AS BIGINT) AS previous
    FROM cur c FULL OUTER JOIN prev p
      ON c.country_code IS NOT DISTINCT FROM p.country_code AND c.scientific_name IS NOT DISTINCT FROM p.scientific_name
)
SELECT country_code, scientific_name, current, previous, current - previous AS change,
       CASE WHEN previous <> 0 THEN current / previous END AS ratio
FROM j
