SELECT english_name, ebird_scientific_name, scientific_name, "order", family,
       CASE WHEN scientific_name IS NULL THEN 'null_target' ELSE 'not_in_backbone' END AS reason
FROM crosswalk
WHERE scientific_name IS NULL
   OR (scientific_name <> 'Not Exist' AND scientific_name NOT IN (SELECT scientific_name FROM stage_taxonomy))
