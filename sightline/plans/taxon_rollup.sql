WITH rows AS (SELECT * FROM observations_with_status WHERE observation_date IS NOT NULL)
SELECT observation_date, "order", family, genus, 3 AS level, CAST(sum(individual_count) AS BIGINT) AS individuals, count(DISTINCT scientific_name) AS species FROM rows GROUP BY observation_date, "order", family, genus
UNION ALL
SELECT observation_date, "order", family, NULL, 2, CAST(sum(individual_count) AS BIGINT), count(DISTINCT scientific_name) FROM rows GROUP BY observation_date, "order", family
UNION ALL
SELECT observation_date, "order", NULL, NULL, 1, CAST(sum(individual_count) AS BIGINT), count(DISTINCT scientific_name) FROM rows GROUP BY observation_date, "order"
UNION ALL
SELECT observation_date, NULL, NULL, NULL, 0, CAST(sum(individual_count) AS BIGINT), count(DISTINCT scientific_name) FROM rows GROUP BY observation_date
