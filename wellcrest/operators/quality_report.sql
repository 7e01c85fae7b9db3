-- uses: enriched
WITH dist AS (
    SELECT 'company_size' AS column_name, company_size AS value, count(*) AS n FROM survey_responses
    WHERE company_size IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'work_mode', work_mode, count(*) FROM survey_responses WHERE work_mode IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'burnout_level', burnout_level, count(*) FROM survey_responses
    WHERE burnout_level IS NOT NULL GROUP BY 2
)
SELECT 'survey_responses' AS source_file,
       'company_catalog' AS company_source,
       (SELECT CAST(count(*) AS BIGINT) FROM survey_responses) AS rows,
       CAST(29 AS BIGINT) AS columns_source,
       CAST(56 AS BIGINT) AS columns_enriched,
       (SELECT CAST(count(*) AS BIGINT) FROM company_catalog) AS company_aliases,
       'wellbeing_interventions,company_monthly_operations' AS sqlite_database,
       (SELECT CAST(count(*) AS BIGINT) FROM wellbeing_interventions) AS interventions,
       (SELECT CAST(count(DISTINCT period_month) AS BIGINT) FROM monthly_operations) AS operation_months,
       (SELECT CAST(count(*) AS BIGINT) FROM monthly_operations) AS operation_rows,
       (SELECT t FROM thr) AS burnout_risk_threshold_p75,
       (SELECT round_even(avg(high_burnout_risk) * 10000, 0) / 10000 FROM enriched) AS high_burnout_risk_rate,
       (SELECT count(*) = count(DISTINCT respondent_id) FROM enriched) AS respondent_id_unique,
       (SELECT CAST(count(*) FILTER (WHERE NOT coalesce(company_size = company_size_company, false)) AS BIGINT)
        FROM enriched) AS company_size_mismatches,
       (SELECT CAST(count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS BIGINT) FROM enriched)
           AS missing_coordinates,
       (SELECT map_from_entries(list((value, CAST(n AS BIGINT)))) FROM dist WHERE column_name = 'company_size')
           AS company_size_distribution,
       (SELECT map_from_entries(list((value, CAST(n AS BIGINT)))) FROM dist WHERE column_name = 'work_mode')
           AS work_mode_distribution,
       (SELECT map_from_entries(list((value, CAST(n AS BIGINT)))) FROM dist WHERE column_name = 'burnout_level')
           AS burnout_level_distribution
