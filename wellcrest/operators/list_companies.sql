SELECT company_id, company_alias, company_size, supported_roles, primary_segment, remote_policy, country, city,
       region, latitude, longitude, timezone
FROM company_catalog
WHERE lower(country) = lower('CHILE')
  AND list_contains(string_split(lower(supported_roles), '|'), lower('devops'))
ORDER BY company_size, company_id
