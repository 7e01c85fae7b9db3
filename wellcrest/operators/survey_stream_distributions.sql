SELECT column_name, value, CAST(count(*) AS BIGINT) AS respondents
FROM (
    SELECT 'company_size' AS column_name, company_size AS value, 1 AS pos FROM survey_responses
    UNION ALL SELECT 'work_mode', work_mode, 2 FROM survey_responses
    UNION ALL SELECT 'burnout_level', burnout_level, 3 FROM survey_responses
)
WHERE value IS NOT NULL
GROUP BY column_name, value, pos
ORDER BY pos, respondents DESC, value
