SELECT *, list_filter([CASE WHEN countryCode IS NULL THEN 'countryCode' END,
                       CASE WHEN countryName IS NULL THEN 'countryName' END,
                       CASE WHEN obsDt IS NULL THEN 'obsDt' END,
                       CASE WHEN lng IS NULL THEN 'lng' END,
                       CASE WHEN subId IS NULL THEN 'subId' END], lambda x: x IS NOT NULL) AS reasons
FROM observations
WHERE countryCode IS NULL OR countryName IS NULL OR obsDt IS NULL OR lng IS NULL OR subId IS NULL
