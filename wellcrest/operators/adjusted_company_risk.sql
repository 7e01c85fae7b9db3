-- uses: enriched
WITH rated AS (
  SELECT company_id, high_burnout_risk,
         avg(high_burnout_risk) OVER (PARTITION BY job_role, work_mode, experience_group) AS r
  FROM enriched44
)
SELECT company_id, count(*)::BIGINT AS respondents, sum(high_burnout_risk)::BIGINT AS observed, sum(r) AS expected,
       sum(high_burnout_risk) / nullif(sum(r), 0) AS risk_ratio,
       (sum(high_burnout_risk) - sum(r)) / nullif(sqrt(sum(r * (1 - r))), 0) AS z_score
FROM rated
WHERE company_id IS NOT NULL
GROUP BY company_id
