WITH copies AS (SELECT *, count(*) AS c FROM observations GROUP BY ALL)
SELECT countryCode, request_date, CAST(sum(c) AS BIGINT) AS rows, CAST(sum(c - 1) AS BIGINT) AS repeated_rows,
       count(DISTINCT CASE WHEN c > 1 THEN subId END) AS repeated_checklists
FROM copies GROUP BY countryCode, request_date HAVING max(c) > 1
