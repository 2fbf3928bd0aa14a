SELECT countryCode, countryName, regionName, count(*) AS rows
FROM observations o
WHERE NOT EXISTS (
    SELECT 1 FROM countries c
    WHERE c.iso_alpha2_code IS NOT DISTINCT FROM o.countryCode
      AND c.country_or_area IS NOT DISTINCT FROM o.countryName
      AND c.region_name IS NOT DISTINCT FROM o.regionName)
GROUP BY ALL
