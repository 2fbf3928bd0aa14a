SELECT scientific_name, min(latitude) AS min_lat, max(latitude) AS max_lat, min(longitude) AS min_lng,
       max(longitude) AS max_lng, count(DISTINCT country_code) AS countries,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located_sightings
FROM observations_with_status WHERE scientific_name IS NOT NULL GROUP BY ALL
