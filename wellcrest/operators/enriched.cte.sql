-- Chain of common table expressions computing the enriched respondent table.
-- The company draw is computed by brute force: every candidate of the stratum
-- with its cumulative weight interval, kept where the draw falls inside.
resp AS (
    SELECT printf('RSP-%06d', row_number() OVER (ORDER BY source_line)) AS respondent_id, *
    FROM survey_responses
),
thr AS (
    SELECT quantile_cont(burnout_score, 0.75) AS t FROM survey_responses
),
flagged AS (
    SELECT r.*,
           CAST(CASE WHEN r.burnout_score >= thr.t THEN 1 ELSE 0 END AS BIGINT) AS high_burnout_risk,
           CASE WHEN r.experience_years > -0.01 AND r.experience_years <= 2 THEN '0-2 junior'
                WHEN r.experience_years > 2 AND r.experience_years <= 5 THEN '3-5 intermedia'
                WHEN r.experience_years > 5 AND r.experience_years <= 8 THEN '6-8 senior'
                WHEN r.experience_years > 8 THEN '9+ muy experimentada' END AS experience_group
    FROM resp r CROSS JOIN thr
),
cand_raw AS (
    SELECT company_id, company_size, unnest(string_split(supported_roles, '|')) AS role
    FROM company_catalog
    WHERE supported_roles IS NOT NULL AND company_size IS NOT NULL
),
cand AS (
    SELECT company_id, company_size, role,
           row_number() OVER (PARTITION BY company_size, role ORDER BY company_id) - 1 AS i,
           count(*) OVER (PARTITION BY company_size, role) AS n,
           CASE company_size WHEN 'Startup' THEN 14 WHEN 'MNC' THEN 11 ELSE 10 END AS a,
           CASE company_size WHEN 'Startup' THEN 7 WHEN 'MNC' THEN 9 ELSE 10 END AS b
    FROM cand_raw
),
cand_w AS (
    SELECT *, a * greatest(n - 1, 1) + (b - a) * i AS w FROM cand
),
cand_iv AS (
    SELECT *,
           coalesce(sum(w) OVER (PARTITION BY company_size, role ORDER BY i
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lo,
           sum(w) OVER (PARTITION BY company_size, role) AS total_w
    FROM cand_w
),
drawn AS (
    SELECT respondent_id, company_size, job_role,
           CAST(('0x' || substr(md5('20260622:assign:' || respondent_id), 1, 8)) AS BIGINT) AS h
    FROM flagged
),
pick AS (
    SELECT d.respondent_id, c.company_id
    FROM drawn d
    JOIN cand_iv c ON c.company_size = d.company_size AND c.role = d.job_role
    WHERE (CAST(d.h AS HUGEINT) * c.total_w) // 4294967296 >= c.lo
      AND (CAST(d.h AS HUGEINT) * c.total_w) // 4294967296 < c.lo + c.w
),
iv_sum AS (
    SELECT company_id,
           CAST(count(intervention_id) AS BIGINT) AS interventions_total,
           CAST(sum(CASE WHEN status IN ('Active', 'Planned') THEN 1 ELSE 0 END) AS BIGINT) AS active_interventions,
           coalesce(sum(CASE WHEN status IN ('Active', 'Planned') THEN monthly_cost END), 0.0) AS planned_monthly_cost,
           avg(CASE WHEN status IN ('Active', 'Planned') THEN coverage_percent END) AS avg_intervention_coverage,
           max(expected_impact) AS max_expected_impact
    FROM wellbeing_interventions
    WHERE company_id IS NOT NULL
    GROUP BY company_id
),
ops_sum AS (
    SELECT company_id,
           avg(avg_meetings_per_week) AS avg_meetings_per_week,
           avg(avg_overtime_hours) AS avg_operational_overtime,
           avg(deadline_pressure_index) AS deadline_pressure_index,
           avg(absenteeism_rate) AS absenteeism_rate,
           avg(turnover_risk_rate) AS turnover_risk_rate,
           avg(pulse_engagement_score) AS pulse_engagement_score
    FROM monthly_operations
    GROUP BY company_id
),
ctx AS (
    SELECT coalesce(i.company_id, o.company_id) AS company_id,
           CAST(coalesce(i.interventions_total, 0) AS BIGINT) AS interventions_total,
           CAST(coalesce(i.active_interventions, 0) AS BIGINT) AS active_interventions,
           coalesce(i.planned_monthly_cost, 0.0) AS planned_monthly_cost,
           coalesce(i.avg_intervention_coverage, 0.0) AS avg_intervention_coverage,
           coalesce(i.max_expected_impact, 0.0) AS max_expected_impact,
           o.avg_meetings_per_week, o.avg_operational_overtime, o.deadline_pressure_index,
           o.absenteeism_rate, o.turnover_risk_rate, o.pulse_engagement_score
    FROM iv_sum i FULL OUTER JOIN ops_sum o ON i.company_id = o.company_id
),
enriched44 AS (
    SELECT f.*, p.company_id,
           c.company_alias, c.company_size AS company_size_company, c.supported_roles, c.primary_segment,
           c.remote_policy, c.country, c.city, c.region, c.latitude, c.longitude, c.timezone
    FROM flagged f
    LEFT JOIN pick p ON p.respondent_id = f.respondent_id
    LEFT JOIN company_catalog c ON c.company_id = p.company_id
),
enriched AS (
    SELECT e.*,
           x.interventions_total, x.active_interventions, x.planned_monthly_cost, x.avg_intervention_coverage,
           x.max_expected_impact, x.avg_meetings_per_week, x.avg_operational_overtime, x.deadline_pressure_index,
           x.absenteeism_rate, x.turnover_risk_rate, x.pulse_engagement_score,
           CAST(CASE WHEN e.high_burnout_risk = 1 AND x.active_interventions = 0 THEN 1 ELSE 0 END AS BIGINT)
               AS intervention_gap
    FROM enriched44 e
    LEFT JOIN ctx x ON x.company_id = e.company_id
),
metrics AS (
    SELECT company_id, company_alias, company_size, country, city, region, latitude, longitude,
           remote_policy, primary_segment,
           CAST(count(*) AS BIGINT) AS respondents,
           avg(burnout_score) AS burnout_score_avg,
           avg(high_burnout_risk) AS high_burnout_risk_rate,
           avg(work_hours_per_week) AS work_hours_avg,
           avg(overtime_hours) AS overtime_avg,
           avg(manager_support) AS manager_support_avg,
           avg(work_life_balance) AS work_life_balance_avg,
           avg(sleep_hours) AS sleep_hours_avg
    FROM enriched
    WHERE company_id IS NOT NULL AND company_alias IS NOT NULL AND company_size IS NOT NULL
      AND country IS NOT NULL AND city IS NOT NULL AND region IS NOT NULL AND latitude IS NOT NULL
      AND longitude IS NOT NULL AND remote_policy IS NOT NULL AND primary_segment IS NOT NULL
    GROUP BY ALL
),
view AS (
    SELECT * FROM enriched
),
view_rate AS (
    SELECT avg(high_burnout_risk) AS vr FROM view
),
rollup AS (
    SELECT company_id, company_alias, company_size, country, city, latitude, longitude,
           CAST(count(respondent_id) AS BIGINT) AS respondents,
           avg(high_burnout_risk) AS high_risk_rate,
           avg(intervention_gap) AS intervention_gap_rate,
           avg(burnout_score) AS burnout_avg,
           avg(work_hours_per_week) AS work_hours_avg,
           avg(overtime_hours) AS overtime_avg,
           avg(manager_support) AS manager_support_avg,
           avg(work_life_balance) AS work_life_balance_avg,
           avg(sleep_hours) AS sleep_hours_avg,
           max(active_interventions) AS active_interventions,
           max(interventions_total) AS interventions_total,
           max(planned_monthly_cost) AS planned_monthly_cost,
           max(avg_intervention_coverage) AS avg_intervention_coverage,
           max(max_expected_impact) AS max_expected_impact,
           max(deadline_pressure_index) AS deadline_pressure_index,
           max(absenteeism_rate) AS absenteeism_rate,
           max(turnover_risk_rate) AS turnover_risk_rate,
           max(pulse_engagement_score) AS pulse_engagement_score
    FROM view
    WHERE company_id IS NOT NULL AND company_alias IS NOT NULL AND company_size IS NOT NULL
      AND country IS NOT NULL AND city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY company_id, company_alias, company_size, country, city, latitude, longitude
),
mix_counts AS (
    SELECT company_id,
           CAST(sum(CASE WHEN burnout_level = 'Low' THEN 1 ELSE 0 END) AS BIGINT) AS low,
           CAST(sum(CASE WHEN burnout_level = 'Moderate' THEN 1 ELSE 0 END) AS BIGINT) AS moderate,
           CAST(sum(CASE WHEN burnout_level = 'High' THEN 1 ELSE 0 END) AS BIGINT) AS high
    FROM view
    WHERE company_id IS NOT NULL AND burnout_level IS NOT NULL
    GROUP BY company_id
),
mix AS (
    SELECT company_id, low, moderate, high,
           CASE WHEN low + moderate + high > 0 THEN low / (low + moderate + high) END AS low_share,
           CASE WHEN low + moderate + high > 0 THEN moderate / (low + moderate + high) END AS moderate_share,
           CASE WHEN low + moderate + high > 0 THEN high / (low + moderate + high) END AS high_share,
           CASE WHEN low >= moderate AND low >= high THEN 'Low'
                WHEN moderate >= high THEN 'Moderate' ELSE 'High' END AS dominant_burnout_level
    FROM mix_counts
),
profile AS (
    SELECT r.*,
           100 * (r.high_risk_rate - v.vr) AS risk_delta_pp,
           CASE WHEN 100 * (r.high_risk_rate - v.vr) <= -2 THEN 'Bajo el promedio'
                WHEN 100 * (r.high_risk_rate - v.vr) <= 2 THEN 'Similar al promedio'
                ELSE 'Sobre el promedio' END AS risk_category,
           m.low_share, m.moderate_share, m.high_share, m.dominant_burnout_level
    FROM rollup r CROSS JOIN view_rate v
    LEFT JOIN mix m ON m.company_id = r.company_id
)
