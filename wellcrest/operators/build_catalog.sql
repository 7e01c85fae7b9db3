WITH n AS (
    SELECT org_seq, company_size, row_number() OVER (PARTITION BY company_size ORDER BY org_seq) AS ordinal,
           replace(upper(company_size), '-', '') AS code
    FROM organizations
),
r AS (SELECT array_to_string(list_sort(list_distinct(list(job_role))), '|') AS all_roles
      FROM survey_responses WHERE job_role IS NOT NULL),
a AS (
    SELECT n.*, ordinal - 1 AS j,
           'ORG-' || code || '-' || printf('%03d', ordinal) AS company_id,
           'Alias ' || code || '-' || printf('%03d', ordinal) AS company_alias
    FROM n
),
w AS (
    SELECT s.company_size, l.*,
           CASE s.company_size WHEN 'Startup' THEN weight_startup WHEN 'Mid-size' THEN weight_midsize
                               WHEN 'Large' THEN weight_large ELSE weight_mnc END AS wt
    FROM office_locations l CROSS JOIN (SELECT unnest(['Startup', 'Mid-size', 'Large', 'MNC']) AS company_size) s
),
iv AS (
    SELECT *, sum(wt) OVER (PARTITION BY company_size ORDER BY city ROWS UNBOUNDED PRECEDING) - wt AS lo,
           sum(wt) OVER (PARTITION BY company_size) AS total_w
    FROM w
),
placed AS (
    SELECT a.company_id, iv.country, iv.city, iv.region, iv.latitude, iv.longitude, iv.timezone
    FROM a JOIN iv ON iv.company_size = a.company_size
    WHERE floor(CAST(('0x' || substr(md5('20260622:location:' || a.company_id), 1, 8)) AS BIGINT) * iv.total_w
                / 4294967296.0) >= iv.lo
      AND floor(CAST(('0x' || substr(md5('20260622:location:' || a.company_id), 1, 8)) AS BIGINT) * iv.total_w
                / 4294967296.0) < iv.lo + iv.wt
)
SELECT a.company_id, a.company_alias, a.company_size,
       CASE WHEN a.company_size IN ('Large', 'MNC') THEN r.all_roles
            ELSE (['Backend Developer|DevOps|Frontend Developer|QA Engineer|Software Engineer',
                   'Backend Developer|Data Scientist|ML Engineer|Product Manager|Software Engineer',
                   'Backend Developer|Frontend Developer|Product Manager|QA Engineer|Software Engineer',
                   'Data Scientist|DevOps|ML Engineer|QA Engineer|Software Engineer'])[(a.j % 4) + 1] END
           AS supported_roles,
       (['SaaS', 'Fintech', 'Healthtech', 'Retail Tech', 'Cloud Services', 'Data Platforms', 'Cybersecurity',
         'Enterprise Software'])[(a.j % 8) + 1] AS primary_segment,
       CASE a.company_size
           WHEN 'Startup' THEN (['Remote-first', 'Hybrid-flex'])[(a.j % 2) + 1]
           WHEN 'Mid-size' THEN (['Hybrid-flex', 'Office-optional', 'Remote-first'])[(a.j % 3) + 1]
           WHEN 'Large' THEN (['Hybrid-standard', 'Office-optional'])[(a.j % 2) + 1]
           WHEN 'MNC' THEN (['Hybrid-standard', 'Regional-policy'])[(a.j % 2) + 1] END AS remote_policy,
       p.country, p.city, p.region, p.latitude, p.longitude, p.timezone
FROM a CROSS JOIN r JOIN placed p ON p.company_id = a.company_id
