SELECT country, city, region, latitude, longitude, timezone, CAST(count(*) AS BIGINT) AS companies,
       array_to_string(list_sort(list_distinct(list(company_size))), '|') AS company_sizes
FROM company_catalog
WHERE country IS NOT NULL AND city IS NOT NULL AND region IS NOT NULL AND latitude IS NOT NULL
  AND longitude IS NOT NULL AND timezone IS NOT NULL
GROUP BY country, city, region, latitude, longitude, timezone
ORDER BY country, city
