WITH ids AS (
    SELECT 'wellbeing_interventions' AS table_name, company_id FROM wellbeing_interventions
    UNION ALL SELECT 'monthly_operations', company_id FROM monthly_operations
)
SELECT table_name, company_id, CAST(count(*) AS BIGINT) AS rows
FROM ids
WHERE company_id IS NULL OR company_id NOT IN (SELECT company_id FROM company_catalog WHERE company_id IS NOT NULL)
GROUP BY table_name, company_id
