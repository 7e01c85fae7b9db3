WITH valid AS (
  SELECT * FROM monthly_operations WHERE regexp_full_match(period_month, '[0-9]{4}-(0[1-9]|1[0-2])')
), months AS (
  SELECT strftime(unnest(generate_series(min(period_month || '-01')::DATE, max(period_month || '-01')::DATE,
                                         INTERVAL 1 MONTH)), '%Y-%m') AS period_month
  FROM valid
), latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY company_id, period_month ORDER BY reported_at DESC) = 1
), programme AS (
  SELECT DISTINCT intervention_id, company_id, start_month, end_month, monthly_cost
  FROM wellbeing_interventions
  WHERE status IN ('Active', 'Completed')
), running AS (
  SELECT company_id, period_month, count(*) AS n, sum(monthly_cost) AS cost
  FROM programme JOIN months ON period_month >= start_month AND period_month <= coalesce(end_month, '9999-12')
  GROUP BY ALL
)
SELECT c.company_id, c.company_size, m.period_month, l.deadline_pressure_index, l.avg_overtime_hours,
       l.absenteeism_rate, l.pulse_engagement_score, coalesce(r.n, 0)::BIGINT AS running_programmes,
       coalesce(r.cost, 0) AS programme_cost
FROM (SELECT DISTINCT company_id, company_size FROM company_catalog) c CROSS JOIN months m
LEFT JOIN latest l ON l.company_id = c.company_id AND l.period_month = m.period_month
LEFT JOIN running r ON r.company_id = c.company_id AND r.period_month = m.period_month
