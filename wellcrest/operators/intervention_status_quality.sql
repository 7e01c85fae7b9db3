SELECT company_id, CAST(count(*) AS BIGINT) AS interventions,
       CAST(count(*) FILTER (WHERE status NOT IN ('Active', 'Planned', 'Completed', 'Paused')
                               AND lower(trim(status)) IN ('active', 'planned', 'completed', 'paused')) AS BIGINT)
           AS variant_status,
       CAST(count(*) FILTER (WHERE status NOT IN ('Active', 'Planned', 'Completed', 'Paused')
                               AND lower(trim(status)) NOT IN ('active', 'planned', 'completed', 'paused')) AS BIGINT)
           AS unknown_status,
       CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS null_status
FROM wellbeing_interventions
GROUP BY company_id
