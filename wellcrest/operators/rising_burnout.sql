-- uses: enriched
WITH aged AS (
  SELECT *, date_diff('month', date_trunc('month', submitted_at), (SELECT date_trunc('month', max(submitted_at)) FROM survey_responses)) AS months_ago
  FROM enriched44
), long AS (
  SELECT 'company_id' AS dimension, company_id AS value, months_ago, high_burnout_risk AS h FROM aged
  UNION ALL SELECT 'company_size', company_size, months_ago, high_burnout_risk FROM aged
  UNION ALL SELECT 'job_role', job_role, months_ago, high_burnout_risk FROM aged
  UNION ALL SELECT 'work_mode', work_mode, months_ago, high_burnout_risk FROM aged
  UNION ALL SELECT 'country', country, months_ago, high_burnout_risk FROM aged
), rated AS (
  SELECT dimension, value, count(*) FILTER (months_ago >= 3)::BIGINT AS n1, count(*) FILTER (months_ago < 3)::BIGINT AS n2,
         avg(h) FILTER (months_ago >= 3) AS r1, avg(h) FILTER (months_ago < 3) AS r2, avg(h) AS p
  FROM long
  WHERE value IS NOT NULL AND months_ago < 6
  GROUP BY ALL
)
SELECT dimension, value, n1 AS earlier_respondents, n2 AS recent_respondents, r1 AS earlier_rate, r2 AS recent_rate,
       CASE WHEN n1 > 0 AND n2 > 0 AND p > 0 AND p < 1 THEN (r2 - r1) / sqrt(p * (1 - p) * (1 / n1 + 1 / n2)) END AS z_score
FROM rated
