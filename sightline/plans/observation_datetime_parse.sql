WITH texts AS (SELECT DISTINCT obsDt FROM observations WHERE obsDt IS NOT NULL),
parsed AS (
    SELECT obsDt,
           CASE WHEN regexp_full_match(trim(obsDt), '\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{1,2}(:\d{1,2})?)?')
                THEN try_strptime(trim(obsDt), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])
           END AS dt
    FROM texts
)
SELECT obsDt, CAST(dt AS DATE) AS observation_date, strftime(dt, '%H:%M:%S') AS observation_time
FROM parsed
