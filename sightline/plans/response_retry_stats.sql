WITH replies AS (SELECT DISTINCT response_id, attempt, status, countryCode, request_date FROM observation_responses)
SELECT attempt, status, count(*) AS attempts, count(DISTINCT countryCode) AS countries,
       min(request_date) AS first_date, max(request_date) AS last_date
FROM replies GROUP BY attempt, status
