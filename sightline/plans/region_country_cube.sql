SELECT region_name, country_code, iucn_global_status,
       CAST(grouping(region_name, country_code, iucn_global_status) AS INTEGER) AS grouping_id,
       CAST(sum(individual_count) AS BIGINT) AS individuals, count(DISTINCT sub_id) AS checklists
FROM observations_with_status
GROUP BY CUBE (region_name, country_code, iucn_global_status)
