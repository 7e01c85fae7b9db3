-- uses: enriched
WITH groups AS (
  SELECT company_id, job_role, work_mode, count(*)::BIGINT AS respondents, sum(high_burnout_risk)::BIGINT AS high_risk_respondents
  FROM enriched44
  WHERE company_id IS NOT NULL AND job_role IS NOT NULL AND work_mode IS NOT NULL
  GROUP BY ALL
)
SELECT g.*, count(DISTINCT i.intervention_id)::BIGINT AS company_programmes,
       count(DISTINCT i.intervention_id) FILTER (
         target_role IN ('All roles', g.job_role) AND target_work_mode IN ('All', g.work_mode))::BIGINT AS reaching_programmes
FROM groups g
LEFT JOIN wellbeing_interventions i ON i.company_id = g.company_id AND i.status IN ('Active', 'Planned')
GROUP BY ALL
