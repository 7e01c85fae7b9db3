-- uses: enriched
SELECT period_month, avg(deadline_pressure_index) AS deadline_pressure_index,
       avg(avg_overtime_hours) AS avg_overtime_hours, avg(pulse_engagement_score) AS pulse_engagement_score,
       avg(absenteeism_rate) AS absenteeism_rate
FROM monthly_operations
WHERE company_id IN (SELECT company_id FROM view WHERE company_id IS NOT NULL) AND period_month IS NOT NULL
GROUP BY period_month
ORDER BY period_month
