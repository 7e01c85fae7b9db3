-- uses: enriched
SELECT 'respondents' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM enriched
UNION ALL SELECT 'companies', CAST(count(*) AS BIGINT) FROM company_catalog
UNION ALL SELECT 'enriched', CAST(count(*) AS BIGINT) FROM enriched
UNION ALL SELECT 'company_metrics', CAST(count(*) AS BIGINT) FROM metrics
UNION ALL SELECT 'interventions', CAST(count(*) AS BIGINT) FROM wellbeing_interventions
UNION ALL SELECT 'operations', CAST(count(*) AS BIGINT) FROM monthly_operations
