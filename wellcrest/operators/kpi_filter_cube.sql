-- uses: enriched
WITH cells AS (
    SELECT company_size, work_mode, job_role,
           grouping(company_size) AS all_size, grouping(work_mode) AS all_mode, grouping(job_role) AS all_role,
           CAST(count(*) AS BIGINT) AS records,
           coalesce(100 * avg(high_burnout_risk), 0.0) AS high_risk_pct,
           coalesce(100 * avg(intervention_gap), 0.0) AS gap_pct
    FROM enriched
    GROUP BY CUBE (company_size, work_mode, job_role)
),
company_cost AS (
    SELECT company_size, work_mode, job_role,
           grouping(company_size) AS all_size, grouping(work_mode) AS all_mode, grouping(job_role) AS all_role,
           company_id, company_alias, csize, country, city, latitude, longitude,
           max(planned_monthly_cost) AS cost
    FROM (SELECT *, company_size AS csize FROM enriched)
    WHERE company_id IS NOT NULL AND company_alias IS NOT NULL AND csize IS NOT NULL AND country IS NOT NULL
      AND city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY GROUPING SETS (
        (company_size, work_mode, job_role, company_id, company_alias, csize, country, city, latitude, longitude),
        (company_size, work_mode, company_id, company_alias, csize, country, city, latitude, longitude),
        (company_size, job_role, company_id, company_alias, csize, country, city, latitude, longitude),
        (work_mode, job_role, company_id, company_alias, csize, country, city, latitude, longitude),
        (company_size, company_id, company_alias, csize, country, city, latitude, longitude),
        (work_mode, company_id, company_alias, csize, country, city, latitude, longitude),
        (job_role, company_id, company_alias, csize, country, city, latitude, longitude),
        (company_id, company_alias, csize, country, city, latitude, longitude)
    )
),
cost AS (
    SELECT company_size, work_mode, job_role, all_size, all_mode, all_role,
           sum(coalesce(cost, 0.0)) / 1000.0 AS monthly_investment_k
    FROM company_cost
    GROUP BY ALL
)
SELECT c.company_size, c.work_mode, c.job_role, c.records, c.high_risk_pct, c.gap_pct,
       coalesce(k.monthly_investment_k, 0.0) AS monthly_investment_k
FROM cells c
LEFT JOIN cost k
  ON k.all_size = c.all_size AND k.all_mode = c.all_mode AND k.all_role = c.all_role
 AND k.company_size IS NOT DISTINCT FROM c.company_size AND k.work_mode IS NOT DISTINCT FROM c.work_mode
 AND k.job_role IS NOT DISTINCT FROM c.job_role
WHERE (c.all_size = 1 OR c.company_size IS NOT NULL)
  AND (c.all_mode = 1 OR c.work_mode IS NOT NULL)
  AND (c.all_role = 1 OR c.job_role IS NOT NULL)
