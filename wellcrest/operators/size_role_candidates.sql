SELECT company_size, role, CAST(count(*) AS BIGINT) AS companies
FROM (SELECT company_size, unnest(string_split(supported_roles, '|')) AS role FROM company_catalog
      WHERE supported_roles IS NOT NULL)
WHERE company_size IS NOT NULL AND role IS NOT NULL
GROUP BY company_size, role
