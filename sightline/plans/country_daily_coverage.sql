WITH pairs AS (
    SELECT countryCode, request_date, count(DISTINCT attempt) AS attempts
    FROM observation_responses GROUP BY countryCode, request_date
)
SELECT p.countryCode, p.request_date, p.attempts,
       CASE WHEN f.status = 200 AND json_array_length(f.body) > 0 THEN 'data'
            WHEN f.status = 200 THEN 'empty'
            WHEN f.status IS NOT NULL THEN 'client_error'
            ELSE 'failed' END AS outcome,
       CAST(CASE WHEN f.status = 200 THEN json_array_length(f.body) ELSE 0 END AS BIGINT) AS records
FROM pairs p
LEFT JOIN first_decisive f ON p.countryCode IS NOT DISTINCT FROM f.countryCode AND p.request_date = f.request_date
