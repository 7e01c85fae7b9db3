SELECT company_id, company_alias, company_size, supported_roles, primary_segment, remote_policy, country, city,
       region, latitude, longitude, timezone
FROM company_catalog
