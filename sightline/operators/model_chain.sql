-- Staging and enrichment models as plain SQL over the raw tables, for checking
-- the DataFrame models against an independent engine. Query-specific SQL is
-- evaluated inside this WITH clause.
WITH
parsed_observations AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(obsDt), '\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{1,2}(:\d{1,2})?)?')
                THEN try_strptime(trim(obsDt), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])
           END AS _dt
    FROM observations
    WHERE countryCode IS NOT NULL AND countryName IS NOT NULL AND obsDt IS NOT NULL
      AND lng IS NOT NULL AND subId IS NOT NULL
),
stage_observations AS (
    SELECT subId AS sub_id,
           countryCode AS country_code,
           countryName AS country_name,
           CASE WHEN regionName IS NULL AND countryCode = 'AQ' THEN 'Antartica' ELSE regionName END AS region_name,
           comName AS common_name,
           sciName AS ebird_scientific_name,
           CAST(_dt AS DATE) AS observation_date,
           strftime(_dt, '%H:%M:%S') AS observation_time,
           lat AS latitude,
           lng AS longitude,
           CAST(round(coalesce(CASE WHEN isnan(howMany) THEN NULL ELSE howMany END, 1.0)) AS BIGINT) AS individual_count,
           obsValid AS is_validated,
           obsReviewed AS is_reviewed,
           locationPrivate AS is_location_private
    FROM parsed_observations
),
stage_assessments AS (
    SELECT taxon_scientific_name AS scientific_name,
           year_published AS year,
           CASE WHEN red_list_category_code = 'LR/lc' THEN 'LC'
                WHEN red_list_category_code IN ('LR/nt', 'LR/cd', 'nt', 'T') THEN 'NT'
                WHEN red_list_category_code = 'NR' THEN 'NE'
                ELSE red_list_category_code END AS red_list_category_code,
           scopes,
           latest AS latest_status
    FROM assessments
    WHERE latest
),
stage_taxonomy AS (
    SELECT "order", family, genus, species AS scientific_name
    FROM taxonomy
    WHERE taxonRank = 'SPECIES' AND taxonomicStatus = 'ACCEPTED'
      AND species IS NOT NULL AND species NOT LIKE '% x %'
      AND family IS NOT NULL AND "order" IS NOT NULL
),
stage_crosswalk AS (
    SELECT english_name, ebird_scientific_name, scientific_name, family, "order"
    FROM crosswalk
),
status_by_scope AS (
    SELECT scientific_name,
           max(CASE WHEN scopes = 'Global' THEN red_list_category_code END) AS global_status,
           max(CASE WHEN scopes = 'Europe' THEN red_list_category_code END) AS europe_status,
           max(CASE WHEN scopes = 'Mediterranean' THEN red_list_category_code END) AS mediterranean_status
    FROM stage_assessments
    WHERE latest_status
    GROUP BY scientific_name
),
named_observations AS (
    SELECT o.*,
           CASE WHEN c.scientific_name = 'Not Exist' THEN o.ebird_scientific_name ELSE c.scientific_name END AS resolved_name,
           c."order" AS cw_order,
           c.family AS cw_family
    FROM stage_observations o
    LEFT JOIN stage_crosswalk c ON o.ebird_scientific_name = c.ebird_scientific_name
),
observations_with_taxonomy AS (
    SELECT n.sub_id, n.country_code, n.country_name, n.region_name,
           coalesce(t."order", n.cw_order, 'Missing data') AS "order",
           coalesce(t.family, n.cw_family, 'Missing data') AS family,
           coalesce(t.genus, split_part(n.resolved_name, ' ', 1)) AS genus,
           n.common_name,
           n.resolved_name AS scientific_name,
           n.observation_date, n.observation_time, n.latitude, n.longitude, n.individual_count,
           n.is_validated, n.is_reviewed, n.is_location_private
    FROM named_observations n
    LEFT JOIN stage_taxonomy t ON n.resolved_name = t.scientific_name
),
observations_with_status AS (
    SELECT o.sub_id, o.country_code, o.country_name, o.region_name, o."order", o.family, o.genus,
           o.common_name, o.scientific_name, o.observation_date, o.observation_time,
           CASE WHEN CAST(substr(o.observation_time, 1, 2) AS INTEGER) BETWEEN 5 AND 11 THEN 'Morning'
                WHEN CAST(substr(o.observation_time, 1, 2) AS INTEGER) BETWEEN 12 AND 16 THEN 'Afternoon'
                WHEN CAST(substr(o.observation_time, 1, 2) AS INTEGER) BETWEEN 17 AND 20 THEN 'Evening'
                ELSE 'Night' END AS time_of_day,
           o.latitude, o.longitude, o.individual_count, o.is_validated, o.is_reviewed,
           o.is_location_private,
           coalesce(s.global_status, 'Missing data') AS iucn_global_status,
           coalesce(CASE WHEN o.region_name = 'Europe'
                         THEN coalesce(s.europe_status, s.mediterranean_status, s.global_status)
                         ELSE s.global_status END, 'Missing data') AS iucn_regional_status
    FROM observations_with_taxonomy o
    LEFT JOIN status_by_scope s ON o.scientific_name = s.scientific_name
)
,
decisive_attempts AS (
    SELECT countryCode, request_date, attempt, status, body,
           row_number() OVER (PARTITION BY countryCode, request_date ORDER BY attempt) AS attempt_rank
    FROM observation_responses
    WHERE attempt BETWEEN 1 AND 3
      AND ((status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY')
           OR (status IS NOT NULL AND status < 500 AND status <> 200))
),
first_decisive AS (
    SELECT countryCode, request_date, attempt, status, body FROM decisive_attempts WHERE attempt_rank = 1
),
selected_responses AS (
    SELECT countryCode, request_date, attempt, body FROM first_decisive WHERE status = 200
),
flattened_observations AS (
    SELECT countryCode, request_date, r.comName, r.sciName, r.obsDt, r.lat, r.lng, r.howMany,
           r.obsValid, r.obsReviewed, r.locationPrivate, r.subId
    FROM (
        SELECT countryCode, request_date,
               unnest(from_json(body, '[{"comName":"VARCHAR","sciName":"VARCHAR","obsDt":"VARCHAR","lat":"DOUBLE","lng":"DOUBLE","howMany":"DOUBLE","obsValid":"BOOLEAN","obsReviewed":"BOOLEAN","locationPrivate":"BOOLEAN","subId":"VARCHAR"}]')) AS r
        FROM selected_responses
    )
),
loaded_observations AS (
    SELECT f.countryCode, c.country_or_area AS countryName, c.region_name AS regionName,
           f.comName, f.sciName, f.obsDt, f.lat, f.lng, f.howMany, f.obsValid, f.obsReviewed,
           f.locationPrivate, f.subId, f.request_date
    FROM flattened_observations f
    LEFT JOIN countries c ON f.countryCode = c.iso_alpha2_code
),
page_counts AS (
    SELECT page, status, body,
           CASE WHEN NOT json_valid(body) OR body IS NULL THEN NULL
                ELSE coalesce(CASE WHEN json_type(body, '$.assessments') = 'ARRAY'
                                   THEN json_array_length(body, '$.assessments') END, 0)
           END AS n_assessments
    FROM assessment_pages
),
first_stop AS (
    SELECT min(page) AS stop_page FROM page_counts
    WHERE NOT coalesce(status = 200 AND n_assessments > 0, false)
),
kept_pages AS (
    SELECT p.page, p.body FROM page_counts p, first_stop s
    WHERE s.stop_page IS NULL OR p.page < s.stop_page
),
flattened_assessments AS (
    SELECT a.taxon_scientific_name, a.year_published, a.red_list_category_code,
           a.scopes[1].description.en AS scopes, a.latest
    FROM (
        SELECT unnest(from_json(body, '{"assessments":[{"taxon_scientific_name":"VARCHAR","year_published":"VARCHAR","red_list_category_code":"VARCHAR","scopes":[{"description":{"en":"VARCHAR"}}],"latest":"BOOLEAN"}]}').assessments) AS a
        FROM kept_pages
    )
),
fetch_complete AS (
    SELECT s.stop_page IS NOT NULL
           AND (SELECT count(*) FROM kept_pages) = coalesce((SELECT max(page) FROM kept_pages), 0)
           AND s.stop_page = coalesce((SELECT max(page) FROM kept_pages), 0) + 1
           AND coalesce((SELECT status = 200 AND n_assessments = 0 FROM page_counts WHERE page = s.stop_page), false)
           AS complete
    FROM first_stop s
)
