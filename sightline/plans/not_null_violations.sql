SELECT sub_id, country_code, country_name, region_name, "order", family, genus, common_name, scientific_name, observation_date, observation_time, time_of_day, latitude, longitude, individual_count, is_validated, is_reviewed, is_location_private, iucn_global_status, iucn_regional_status,
       list_filter([CASE WHEN sub_id IS NULL THEN 'sub_id' END, CASE WHEN country_code IS NULL THEN 'country_code' END, CASE WHEN country_name IS NULL THEN 'country_name' END, CASE WHEN region_name IS NULL THEN 'region_name' END, CASE WHEN "order" IS NULL THEN 'order' END, CASE WHEN family IS NULL THEN 'family' END, CASE WHEN genus IS NULL THEN 'genus' END, CASE WHEN common_name IS NULL THEN 'common_name' END, CASE WHEN scientific_name IS NULL THEN 'scientific_name' END, CASE WHEN observation_date IS NULL THEN 'observation_date' END, CASE WHEN observation_time IS NULL THEN 'observation_time' END, CASE WHEN time_of_day IS NULL THEN 'time_of_day' END, CASE WHEN latitude IS NULL THEN 'latitude' END, CASE WHEN longitude IS NULL THEN 'longitude' END, CASE WHEN individual_count IS NULL THEN 'individual_count' END], lambda x: x IS NOT NULL) AS failed_columns
FROM observations_with_status
WHERE sub_id IS NULL OR country_code IS NULL OR country_name IS NULL OR region_name IS NULL OR "order" IS NULL OR family IS NULL OR genus IS NULL OR common_name IS NULL OR scientific_name IS NULL OR observation_date IS NULL OR observation_time IS NULL OR time_of_day IS NULL OR latitude IS NULL OR longitude IS NULL OR individual_count IS NULL
