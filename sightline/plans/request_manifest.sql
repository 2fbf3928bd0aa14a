SELECT iso_alpha2_code AS country_code, country_or_area AS country_name, region_name,
       CAST(d AS DATE) AS request_date,
       iso_alpha2_code || '/historic/' || year(d) || '/' || month(d) || '/' || day(d) AS path
FROM countries, (SELECT unnest(generate_series($as_of - $days, $as_of - 1, INTERVAL 1 DAY)) AS d)
WHERE iso_alpha2_code IS NOT NULL
