SELECT 'wellbeing_interventions' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM wellbeing_interventions
UNION ALL
SELECT 'company_monthly_operations', CAST(count(*) AS BIGINT) FROM monthly_operations
