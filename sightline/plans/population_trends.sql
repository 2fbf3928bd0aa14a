WITH reports AS (
    SELECT DISTINCT country_code, scientific_name, sub_id,
           12 * year(observation_date) + month(observation_date) AS month
    FROM observations_with_status WHERE observation_date IS NOT NULL
),
effort AS (SELECT country_code, month, count(DISTINCT sub_id) AS checklists FROM reports GROUP BY ALL),
species AS (SELECT DISTINCT country_code, scientific_name FROM reports WHERE scientific_name IS NOT NULL),
seen AS (SELECT country_code, scientific_name, month, count(DISTINCT sub_id) AS n FROM reports GROUP BY ALL),
series AS (
    SELECT s.country_code, s.scientific_name, e.month, coalesce(n.n, 0) / e.checklists AS y
    FROM species s JOIN effort e ON s.country_code = e.country_code
    LEFT JOIN seen n ON n.country_code = s.country_code AND n.scientific_name = s.scientific_name AND n.month = e.month
),
fits AS (
    SELECT country_code, scientific_name, count(*) AS months, avg(y) AS mean_frequency,
           CASE WHEN count(*) > 1 THEN regr_slope(y, month) END AS slope,
           CASE WHEN count(*) > 1 THEN regr_intercept(y, month) END AS start, regr_sxx(y, month) AS sxx
    FROM series GROUP BY ALL
)
SELECT s.country_code, s.scientific_name, any_value(months) AS months, any_value(mean_frequency) AS mean_frequency,
       any_value(round(12 * slope / mean_frequency, 4)) AS yearly_change,
       CASE WHEN any_value(months) > 2
            THEN round(12 * sqrt(sum((y - start - slope * month) ** 2) / (any_value(months) - 2) / any_value(sxx))
                       / any_value(mean_frequency), 4) END AS std_error
FROM series s JOIN fits f ON s.country_code = f.country_code AND s.scientific_name = f.scientific_name
GROUP BY s.country_code, s.scientific_name
