WITH g AS (
    SELECT country_code, observation_date, scientific_name, CAST(sum(individual_count) AS BIGINT) AS individuals
    FROM observations_with_status
    WHERE observation_date IS NOT NULL AND scientific_name IS NOT NULL GROUP BY ALL
),
r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY country_code, observation_date
                                     ORDER BY individuals DESC, scientific_name ASC) AS INTEGER) AS rank
    FROM g
)
SELECT country_code, observation_date, rank, scientific_name, individuals FROM r WHERE rank <= 10
