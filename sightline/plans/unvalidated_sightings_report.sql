SELECT ebird_scientific_name, count(*) AS sightings,
       count(*) FILTER (WHERE is_reviewed) AS reviewed,
       count(*) FILTER (WHERE NOT is_validated) AS invalid,
       count(*) FILTER (WHERE is_validated IS NULL) AS unknown,
       count(*) FILTER (WHERE NOT is_validated) / count(*) AS invalid_share
FROM stage_observations GROUP BY ebird_scientific_name
