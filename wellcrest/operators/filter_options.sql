-- uses: enriched
WITH o AS (
    SELECT DISTINCT filter_name, value FROM (
        SELECT 'company_size' AS filter_name, company_size AS value FROM enriched
        UNION ALL SELECT 'job_role', job_role FROM enriched
        UNION ALL SELECT 'work_mode', work_mode FROM enriched
        UNION ALL SELECT 'country', country FROM enriched
        UNION ALL SELECT 'burnout_level', burnout_level FROM enriched
        UNION ALL SELECT 'status', status FROM wellbeing_interventions
    ) WHERE value IS NOT NULL
)
SELECT filter_name, value,
       CASE WHEN filter_name = 'status' THEN coalesce(
           CASE value WHEN 'Active' THEN 'Activa' WHEN 'Planned' THEN 'Planificada'
                      WHEN 'Completed' THEN 'Completada' WHEN 'Paused' THEN 'Pausada' END, value)
            ELSE value END AS label
FROM o
ORDER BY CASE filter_name WHEN 'company_size' THEN 1 WHEN 'job_role' THEN 2 WHEN 'work_mode' THEN 3
         WHEN 'country' THEN 4 WHEN 'burnout_level' THEN 5 ELSE 6 END, value
