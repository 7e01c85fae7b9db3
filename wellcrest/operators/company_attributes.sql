WITH n AS (
    SELECT org_seq, company_size, row_number() OVER (PARTITION BY company_size ORDER BY org_seq) - 1 AS j
    FROM organizations
),
r AS (SELECT array_to_string(list_sort(list_distinct(list(job_role))), '|') AS all_roles
      FROM survey_responses WHERE job_role IS NOT NULL)
SELECT org_seq,
       (['SaaS', 'Fintech', 'Healthtech', 'Retail Tech', 'Cloud Services', 'Data Platforms', 'Cybersecurity',
         'Enterprise Software'])[(j % 8) + 1] AS primary_segment,
       CASE company_size
           WHEN 'Startup' THEN (['Remote-first', 'Hybrid-flex'])[(j % 2) + 1]
           WHEN 'Mid-size' THEN (['Hybrid-flex', 'Office-optional', 'Remote-first'])[(j % 3) + 1]
           WHEN 'Large' THEN (['Hybrid-standard', 'Office-optional'])[(j % 2) + 1]
           WHEN 'MNC' THEN (['Hybrid-standard', 'Regional-policy'])[(j % 2) + 1] END AS remote_policy,
       CASE WHEN company_size IN ('Large', 'MNC') THEN r.all_roles
            ELSE (['Backend Developer|DevOps|Frontend Developer|QA Engineer|Software Engineer',
                   'Backend Developer|Data Scientist|ML Engineer|Product Manager|Software Engineer',
                   'Backend Developer|Frontend Developer|Product Manager|QA Engineer|Software Engineer',
                   'Data Scientist|DevOps|ML Engineer|QA Engineer|Software Engineer'])[(j % 4) + 1] END
           AS supported_roles
FROM n CROSS JOIN r
