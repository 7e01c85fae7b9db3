-- uses: enriched
SELECT job_role, work_mode, avg(high_burnout_risk) AS high_risk_rate, avg(work_hours_per_week) AS work_hours_avg,
       avg(overtime_hours) AS overtime_avg, CAST(count(*) AS BIGINT) AS respondents,
       100 * (avg(high_burnout_risk) - any_value(v.vr)) AS risk_delta_pp
FROM view CROSS JOIN view_rate v
WHERE job_role IS NOT NULL AND work_mode IS NOT NULL
GROUP BY job_role, work_mode
