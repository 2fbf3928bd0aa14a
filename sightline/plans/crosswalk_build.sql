WITH observed AS (
    SELECT sciName AS ebird_scientific_name, min(comName) AS english_name
    FROM observations WHERE sciName IS NOT NULL GROUP BY sciName
),
accepted AS (
    SELECT scientific_name, min("order") AS o, min(family) AS f FROM stage_taxonomy GROUP BY scientific_name
),
synonyms AS (
    SELECT array_to_string(string_split(scientificName, ' ')[1:2], ' ') AS binomial,
           count(DISTINCT species) AS targets, min(species) AS target
    FROM taxonomy WHERE taxonRank = 'SPECIES' AND contains(taxonomicStatus, 'SYNONYM') GROUP BY 1
),
m AS (
    SELECT o.ebird_scientific_name, o.english_name,
           CASE WHEN a.scientific_name IS NOT NULL THEN 'exact' WHEN s.targets = 1 THEN 'synonym'
                WHEN s.targets > 1 THEN 'ambiguous' ELSE 'none' END AS method,
           CASE WHEN a.scientific_name IS NOT NULL THEN a.scientific_name WHEN s.targets = 1 THEN s.target END AS chosen
    FROM observed o
    LEFT JOIN accepted a ON o.ebird_scientific_name = a.scientific_name
    LEFT JOIN synonyms s ON o.ebird_scientific_name = s.binomial
)
SELECT m.ebird_scientific_name, m.english_name, coalesce(m.chosen, 'Not Exist') AS scientific_name, m.method,
       a.o AS "order", a.f AS family
FROM m LEFT JOIN accepted a ON m.chosen = a.scientific_name
