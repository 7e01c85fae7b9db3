SELECT company_id, company_size, unnest(CASE WHEN supported_roles IS NULL THEN [NULL]
                                             ELSE string_split(supported_roles, '|') END) AS role
FROM company_catalog
