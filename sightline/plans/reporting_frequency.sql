WITH rows AS (
    SELECT DISTINCT country_code, CAST(date_trunc('month', observation_date) AS DATE) AS month,
           sub_id, scientific_name
    FROM observations_with_status WHERE observation_date IS NOT NULL
),
per_species AS (
    SELECT country_code, month, scientific_name, count(sub_id) AS checklists
    FROM rows WHERE scientific_name IS NOT NULL GROUP BY ALL
),
per_month AS (
    SELECT country_code, month, count(DISTINCT sub_id) AS total_checklists FROM rows GROUP BY ALL
)
SELECT s.country_code, s.month, s.scientific_name, s.checklists, m.total_checklists,
       s.checklists / m.total_checklists AS frequency
FROM per_species s JOIN per_month m ON s.country_code = m.country_code AND s.month = m.month
