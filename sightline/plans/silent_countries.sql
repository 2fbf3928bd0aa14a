WITH last_seen AS (
    SELECT countryCode, max(request_date) AS last_request_date
    FROM observations WHERE request_date < $as_of GROUP BY countryCode
)
SELECT c.iso_alpha2_code AS country_code, c.country_or_area AS country_name, l.last_request_date
FROM countries c LEFT JOIN last_seen l ON c.iso_alpha2_code = l.countryCode
WHERE c.iso_alpha2_code IS NOT NULL
  AND (l.last_request_date IS NULL OR l.last_request_date < $as_of - $days)
