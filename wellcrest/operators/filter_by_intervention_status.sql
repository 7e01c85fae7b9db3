-- uses: enriched
SELECT * FROM enriched e
WHERE e.company_id IN (SELECT company_id FROM wellbeing_interventions WHERE status IN ('Active'))
