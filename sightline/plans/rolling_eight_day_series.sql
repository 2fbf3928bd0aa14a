WITH dates AS (SELECT CAST(unnest(generate_series($first, $last, INTERVAL 1 DAY)) AS DATE) AS as_of),
day_totals AS (
    SELECT observation_date, sum(individual_count) AS total FROM observations_with_status
    WHERE observation_date IS NOT NULL GROUP BY ALL
),
rows AS (
    SELECT d.as_of, o.* FROM dates d JOIN observations_with_status o
      ON o.observation_date BETWEEN d.as_of - 8 AND d.as_of - 1
),
maxes AS (
    SELECT d.as_of, max(t.total) AS day_total_max FROM dates d JOIN day_totals t
      ON t.observation_date BETWEEN d.as_of - 8 AND d.as_of - 1 GROUP BY d.as_of
)
SELECT r.as_of, r.country_code, r.scientific_name, r.iucn_global_status,
       CAST(sum(r.individual_count) AS BIGINT) AS individuals, count(DISTINCT r.sub_id) AS checklists,
       CAST(any_value(m.day_total_max) AS BIGINT) AS day_total_max
FROM rows r JOIN maxes m ON r.as_of = m.as_of
GROUP BY r.as_of, r.country_code, r.scientific_name, r.iucn_global_status
