-- Every export month looks at all rows known by then and picks the standing ones anew.
WITH rows AS (
  SELECT DISTINCT *, regexp_extract(source_file, '(^|/)([0-9]{4}-(0[1-9]|1[0-2]))/[^/]*$', 2) AS arrived FROM survey_responses
), exports AS (
  SELECT DISTINCT arrived AS export_month FROM rows WHERE arrived <> ''
), standing AS (
  SELECT export_month, rows.*
  FROM exports JOIN rows ON arrived <> '' AND arrived <= export_month
  QUALIFY row_number() OVER (PARTITION BY export_month, response_id ORDER BY submitted_at DESC, source_line DESC) = 1
), figures AS (
  SELECT export_month, strftime(submitted_at, '%Y-%m') AS submission_month, count(*)::BIGINT AS respondents,
         avg(burnout_score) AS burnout_avg,
         avg((burnout_score >= (SELECT quantile_cont(burnout_score, 0.75) FROM survey_responses))::INT) AS high_risk_rate,
         list(response_id || ':' || source_line ORDER BY response_id) AS who
  FROM standing
  WHERE trim(job_role) <> '' AND lower(trim(company_size)) IN ('startup', 'mid-size', 'large', 'mnc')
    AND lower(trim(work_mode)) IN ('remote', 'hybrid', 'onsite') AND burnout_score IS NOT NULL
  GROUP BY ALL
)
SELECT export_month, submission_month, respondents, burnout_avg, high_risk_rate,
       (SELECT count(*) FROM exports e WHERE e.export_month > f.export_month) =
       (SELECT count(*) FROM figures l WHERE l.submission_month = f.submission_month AND l.export_month > f.export_month AND l.who = f.who)
         AS settled
FROM figures f
