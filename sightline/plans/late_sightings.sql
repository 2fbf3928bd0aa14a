WITH r AS (
    SELECT countryCode AS country_code, CAST(_dt AS DATE) AS d, subId AS sub_id, request_date,
           CAST(round(coalesce(CASE WHEN isnan(howMany) THEN NULL ELSE howMany END, 1.0)) AS BIGINT) AS individual_count
    FROM parsed_observations
)
SELECT country_code, CAST(request_date - d AS INTEGER) AS delay_days, count(*) AS sightings,
       count(DISTINCT sub_id) AS checklists, CAST(sum(individual_count) AS BIGINT) AS individuals
FROM r WHERE d IS NOT NULL AND d < request_date GROUP BY ALL
