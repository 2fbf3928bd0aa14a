SELECT scientific_name,
       CAST(coalesce(sum(individual_count) FILTER (WHERE region_name = 'Africa'), 0) AS BIGINT) AS africa,
       CAST(coalesce(sum(individual_count) FILTER (WHERE region_name = 'Americas'), 0) AS BIGINT) AS americas,
       CAST(coalesce(sum(individual_count) FILTER (WHERE region_name = 'Asia'), 0) AS BIGINT) AS asia,
       CAST(coalesce(sum(individual_count) FILTER (WHERE region_name = 'Europe'), 0) AS BIGINT) AS europe,
       CAST(coalesce(sum(individual_count) FILTER (WHERE region_name = 'Oceania'), 0) AS BIGINT) AS oceania,
       CAST(coalesce(sum(individual_count) FILTER (WHERE region_name = 'Antartica'), 0) AS BIGINT) AS antartica,
       CAST(coalesce(sum(individual_count) FILTER (WHERE region_name IS NULL OR region_name NOT IN
            ('Africa', 'Americas', 'Asia', 'Europe', 'Oceania', 'Antartica')), 0) AS BIGINT) AS other
FROM observations_with_status GROUP BY scientific_name
