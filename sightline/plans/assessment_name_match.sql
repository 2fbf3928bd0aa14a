WITH targets AS (SELECT DISTINCT scientific_name AS target FROM stage_taxonomy),
names AS (
    SELECT DISTINCT taxon_scientific_name AS name FROM assessments
    WHERE latest AND taxon_scientific_name NOT IN (SELECT target FROM targets)
),
synonyms AS (
    SELECT n.name, count(DISTINCT t.species) AS n, min(t.species) AS target
    FROM names n JOIN taxonomy t ON array_to_string(string_split(t.scientificName, ' ')[1:2], ' ') = n.name
    WHERE t.taxonRank = 'SPECIES' AND t.taxonomicStatus LIKE '%SYNONYM%' AND t.species IN (SELECT target FROM targets)
    GROUP BY n.name
),
distances AS (
    SELECT name, target, levenshtein(name, target) AS distance FROM names, targets
    WHERE name NOT IN (SELECT name FROM synonyms) AND abs(length(name) - length(target)) <= 2
),
nearest AS (
    SELECT name, min(distance) AS distance, count(*) AS n, min(target) AS target
    FROM (SELECT *, min(distance) OVER (PARTITION BY name) AS least FROM distances WHERE distance <= 2)
    WHERE distance = least GROUP BY name
),
found AS (
    SELECT n.name AS taxon_scientific_name,
           CASE WHEN s.n = 1 THEN s.target WHEN s.n IS NULL AND e.n = 1 THEN e.target END AS matched_name,
           CASE WHEN s.n = 1 THEN 'synonym' WHEN s.n > 1 OR e.n > 1 THEN 'ambiguous' WHEN e.n = 1 THEN 'spelling' ELSE 'none' END AS method,
           CASE WHEN s.n IS NULL AND e.n = 1 THEN e.distance END AS distance
    FROM names n LEFT JOIN synonyms s ON n.name = s.name LEFT JOIN nearest e ON n.name = e.name
)
SELECT f.*, (SELECT count(*) FROM observations_with_status o
             WHERE o.scientific_name = f.matched_name AND o.iucn_global_status = 'Missing data') AS sightings
FROM found f
