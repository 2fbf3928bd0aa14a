SELECT o.scientific_name, count(*) AS sightings, count(DISTINCT o.country_code) AS countries,
       CAST(sum(o.individual_count) AS BIGINT) AS individuals,
       o.scientific_name IN (SELECT scientific_name FROM stage_taxonomy) AS in_taxonomy,
       coalesce(o.scientific_name IN (SELECT scientific_name FROM status_by_scope
                             WHERE europe_status IS NOT NULL OR mediterranean_status IS NOT NULL), false) AS assessed_elsewhere
FROM observations_with_status o
WHERE o.iucn_global_status = 'Missing data' AND o.scientific_name IS NOT NULL
GROUP BY o.scientific_name
