WITH counts AS (
SELECT 'stage_observations' AS model, 'sub_id' AS column_name, CAST(count(*) FILTER (WHERE sub_id IS NULL) AS BIGINT) AS failures FROM stage_observations
UNION ALL
SELECT 'stage_observations' AS model, 'country_code' AS column_name, CAST(count(*) FILTER (WHERE country_code IS NULL) AS BIGINT) AS failures FROM stage_observations
UNION ALL
SELECT 'stage_observations' AS model, 'country_name' AS column_name, CAST(count(*) FILTER (WHERE country_name IS NULL) AS BIGINT) AS failures FROM stage_observations
UNION ALL
SELECT 'stage_observations' AS model, 'region_name' AS column_name, CAST(count(*) FILTER (WHERE region_name IS NULL) AS BIGINT) AS failures FROM stage_observations
UNION ALL
SELECT 'stage_observations' AS model, 'common_name' AS column_name, CAST(count(*) FILTER (WHERE common_name IS NULL) AS BIGINT) AS failures FROM stage_observations
UNION ALL
SELECT 'stage_observations' AS model, 'ebird_scientific_name' AS column_name, CAST(count(*) FILTER (WHERE ebird_scientific_name IS NULL) AS BIGINT) AS failures FROM stage_observations
UNION ALL
SELECT 'stage_observations' AS model, 'observation_date' AS column_name, CAST(count(*) FILTER (WHERE observation_date IS NULL) AS BIGINT) AS failures FROM stage_observations
UNION ALL
SELECT 'stage_observations' AS model, 'observation_time' AS column_name, CAST(count(*) FILTER (WHERE observation_time IS NULL) AS BIGINT) AS failures FROM stage_observations
UNION ALL
SELECT 'stage_observations' AS model, 'latitude' AS column_name, CAST(count(*) FILTER (WHERE latitude IS NULL) AS BIGINT) AS failures FROM stage_observations
UNION ALL
SELECT 'stage_observations' AS model, 'longitude' AS column_name, CAST(count(*) FILTER (WHERE longitude IS NULL) AS BIGINT) AS failures FROM stage_observations
UNION ALL
SELECT 'stage_observations' AS model, 'individual_count' AS column_name, CAST(count(*) FILTER (WHERE individual_count IS NULL) AS BIGINT) AS failures FROM stage_observations
UNION ALL
SELECT 'stage_assessments' AS model, 'scientific_name' AS column_name, CAST(count(*) FILTER (WHERE scientific_name IS NULL) AS BIGINT) AS failures FROM stage_assessments
UNION ALL
SELECT 'stage_assessments' AS model, 'year' AS column_name, CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS failures FROM stage_assessments
UNION ALL
SELECT 'stage_assessments' AS model, 'red_list_category_code' AS column_name, CAST(count(*) FILTER (WHERE red_list_category_code IS NULL) AS BIGINT) AS failures FROM stage_assessments
UNION ALL
SELECT 'stage_assessments' AS model, 'scopes' AS column_name, CAST(count(*) FILTER (WHERE scopes IS NULL) AS BIGINT) AS failures FROM stage_assessments
UNION ALL
SELECT 'stage_assessments' AS model, 'latest_status' AS column_name, CAST(count(*) FILTER (WHERE latest_status IS NULL) AS BIGINT) AS failures FROM stage_assessments
UNION ALL
SELECT 'stage_taxonomy' AS model, 'order' AS column_name, CAST(count(*) FILTER (WHERE "order" IS NULL) AS BIGINT) AS failures FROM stage_taxonomy
UNION ALL
SELECT 'stage_taxonomy' AS model, 'family' AS column_name, CAST(count(*) FILTER (WHERE family IS NULL) AS BIGINT) AS failures FROM stage_taxonomy
UNION ALL
SELECT 'stage_taxonomy' AS model, 'genus' AS column_name, CAST(count(*) FILTER (WHERE genus IS NULL) AS BIGINT) AS failures FROM stage_taxonomy
UNION ALL
SELECT 'stage_taxonomy' AS model, 'scientific_name' AS column_name, CAST(count(*) FILTER (WHERE scientific_name IS NULL) AS BIGINT) AS failures FROM stage_taxonomy
UNION ALL
SELECT 'stage_crosswalk' AS model, 'english_name' AS column_name, CAST(count(*) FILTER (WHERE english_name IS NULL) AS BIGINT) AS failures FROM stage_crosswalk
UNION ALL
SELECT 'stage_crosswalk' AS model, 'ebird_scientific_name' AS column_name, CAST(count(*) FILTER (WHERE ebird_scientific_name IS NULL) AS BIGINT) AS failures FROM stage_crosswalk
UNION ALL
SELECT 'stage_crosswalk' AS model, 'scientific_name' AS column_name, CAST(count(*) FILTER (WHERE scientific_name IS NULL) AS BIGINT) AS failures FROM stage_crosswalk
UNION ALL
SELECT 'observations_with_taxonomy' AS model, 'sub_id' AS column_name, CAST(count(*) FILTER (WHERE sub_id IS NULL) AS BIGINT) AS failures FROM observations_with_taxonomy
UNION ALL
SELECT 'observations_with_taxonomy' AS model, 'country_code' AS column_name, CAST(count(*) FILTER (WHERE country_code IS NULL) AS BIGINT) AS failures FROM observations_with_taxonomy
UNION ALL
SELECT 'observations_with_taxonomy' AS model, 'country_name' AS column_name, CAST(count(*) FILTER (WHERE country_name IS NULL) AS BIGINT) AS failures FROM observations_with_taxonomy
UNION ALL
SELECT 'observations_with_taxonomy' AS model, 'region_name' AS column_name, CAST(count(*) FILTER (WHERE region_name IS NULL) AS BIGINT) AS failures FROM observations_with_taxonomy
UNION ALL
SELECT 'observations_with_taxonomy' AS model, 'order' AS column_name, CAST(count(*) FILTER (WHERE "order" IS NULL) AS BIGINT) AS failures FROM observations_with_taxonomy
UNION ALL
SELECT 'observations_with_taxonomy' AS model, 'family' AS column_name, CAST(count(*) FILTER (WHERE family IS NULL) AS BIGINT) AS failures FROM observations_with_taxonomy
UNION ALL
SELECT 'observations_with_taxonomy' AS model, 'genus' AS column_name, CAST(count(*) FILTER (WHERE genus IS NULL) AS BIGINT) AS failures FROM observations_with_taxonomy
UNION ALL
SELECT 'observations_with_taxonomy' AS model, 'common_name' AS column_name, CAST(count(*) FILTER (WHERE common_name IS NULL) AS BIGINT) AS failures FROM observations_with_taxonomy
UNION ALL
SELECT 'observations_with_taxonomy' AS model, 'scientific_name' AS column_name, CAST(count(*) FILTER (WHERE scientific_name IS NULL) AS BIGINT) AS failures FROM observations_with_taxonomy
UNION ALL
SELECT 'observations_with_taxonomy' AS model, 'observation_date' AS column_name, CAST(count(*) FILTER (WHERE observation_date IS NULL) AS BIGINT) AS failures FROM observations_with_taxonomy
UNION ALL
SELECT 'observations_with_taxonomy' AS model, 'observation_time' AS column_name, CAST(count(*) FILTER (WHERE observation_time IS NULL) AS BIGINT) AS failures FROM observations_with_taxonomy
UNION ALL
SELECT 'observations_with_taxonomy' AS model, 'latitude' AS column_name, CAST(count(*) FILTER (WHERE latitude IS NULL) AS BIGINT) AS failures FROM observations_with_taxonomy
UNION ALL
SELECT 'observations_with_taxonomy' AS model, 'longitude' AS column_name, CAST(count(*) FILTER (WHERE longitude IS NULL) AS BIGINT) AS failures FROM observations_with_taxonomy
UNION ALL
SELECT 'observations_with_taxonomy' AS model, 'individual_count' AS column_name, CAST(count(*) FILTER (WHERE individual_count IS NULL) AS BIGINT) AS failures FROM observations_with_taxonomy
UNION ALL
SELECT 'observations_with_status' AS model, 'sub_id' AS column_name, CAST(count(*) FILTER (WHERE sub_id IS NULL) AS BIGINT) AS failures FROM observations_with_status
UNION ALL
SELECT 'observations_with_status' AS model, 'country_code' AS column_name, CAST(count(*) FILTER (WHERE country_code IS NULL) AS BIGINT) AS failures FROM observations_with_status
UNION ALL
SELECT 'observations_with_status' AS model, 'country_name' AS column_name, CAST(count(*) FILTER (WHERE country_name IS NULL) AS BIGINT) AS failures FROM observations_with_status
UNION ALL
SELECT 'observations_with_status' AS model, 'region_name' AS column_name, CAST(count(*) FILTER (WHERE region_name IS NULL) AS BIGINT) AS failures FROM observations_with_status
UNION ALL
SELECT 'observations_with_status' AS model, 'order' AS column_name, CAST(count(*) FILTER (WHERE "order" IS NULL) AS BIGINT) AS failures FROM observations_with_status
UNION ALL
SELECT 'observations_with_status' AS model, 'family' AS column_name, CAST(count(*) FILTER (WHERE family IS NULL) AS BIGINT) AS failures FROM observations_with_status
UNION ALL
SELECT 'observations_with_status' AS model, 'genus' AS column_name, CAST(count(*) FILTER (WHERE genus IS NULL) AS BIGINT) AS failures FROM observations_with_status
UNION ALL
SELECT 'observations_with_status' AS model, 'common_name' AS column_name, CAST(count(*) FILTER (WHERE common_name IS NULL) AS BIGINT) AS failures FROM observations_with_status
UNION ALL
SELECT 'observations_with_status' AS model, 'scientific_name' AS column_name, CAST(count(*) FILTER (WHERE scientific_name IS NULL) AS BIGINT) AS failures FROM observations_with_status
UNION ALL
SELECT 'observations_with_status' AS model, 'observation_date' AS column_name, CAST(count(*) FILTER (WHERE observation_date IS NULL) AS BIGINT) AS failures FROM observations_with_status
UNION ALL
SELECT 'observations_with_status' AS model, 'observation_time' AS column_name, CAST(count(*) FILTER (WHERE observation_time IS NULL) AS BIGINT) AS failures FROM observations_with_status
UNION ALL
SELECT 'observations_with_status' AS model, 'time_of_day' AS column_name, CAST(count(*) FILTER (WHERE time_of_day IS NULL) AS BIGINT) AS failures FROM observations_with_status
UNION ALL
SELECT 'observations_with_status' AS model, 'latitude' AS column_name, CAST(count(*) FILTER (WHERE latitude IS NULL) AS BIGINT) AS failures FROM observations_with_status
UNION ALL
SELECT 'observations_with_status' AS model, 'longitude' AS column_name, CAST(count(*) FILTER (WHERE longitude IS NULL) AS BIGINT) AS failures FROM observations_with_status
UNION ALL
SELECT 'observations_with_status' AS model, 'individual_count' AS column_name, CAST(count(*) FILTER (WHERE individual_count IS NULL) AS BIGINT) AS failures FROM observations_with_status
)
SELECT model, column_name, failures, failures = 0 AS passed FROM counts
