WITH rows AS (
    SELECT * FROM observations_with_status WHERE observation_date IS NOT NULL AND scientific_name IS NOT NULL
),
firsts AS (
    SELECT country_code, scientific_name, min(observation_date) AS first_date,
           max(observation_date) AS last_date, count(DISTINCT observation_date) AS days_seen
    FROM rows GROUP BY ALL
)
SELECT f.country_code, f.scientific_name, f.first_date,
       (SELECT count(DISTINCT r.sub_id) FROM rows r
        WHERE r.country_code IS NOT DISTINCT FROM f.country_code AND r.scientific_name = f.scientific_name
          AND r.observation_date = f.first_date) AS first_checklists,
       f.last_date, f.days_seen
FROM firsts f
