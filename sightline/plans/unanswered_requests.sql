WITH replies AS (
    SELECT DISTINCT response_id, countryCode, request_date, fetched_at,
           coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END, false) AS good
    FROM observation_responses
),
failed AS (
    SELECT countryCode, request_date, min(fetched_at) AS first_failed_at
    FROM replies WHERE NOT good GROUP BY ALL
)
SELECT f.countryCode, f.request_date, f.first_failed_at,
       (SELECT count(*) FROM replies r WHERE r.countryCode = f.countryCode AND r.request_date = f.request_date
          AND NOT r.good AND r.fetched_at <= f.first_failed_at + INTERVAL 24 HOUR) AS failures
FROM failed f
WHERE f.first_failed_at + INTERVAL 24 HOUR < (SELECT max(fetched_at) FROM replies)
  AND NOT EXISTS (SELECT 1 FROM replies r WHERE r.countryCode = f.countryCode AND r.request_date = f.request_date
                  AND r.good AND r.fetched_at <= f.first_failed_at + INTERVAL 24 HOUR)
