SELECT company_id, period_month, avg_meetings_per_week, avg_overtime_hours, deadline_pressure_index,
       absenteeism_rate, turnover_risk_rate, pulse_engagement_score, reported_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id, period_month ORDER BY reported_at DESC) AS rn
    FROM monthly_operations
)
WHERE rn = 1
