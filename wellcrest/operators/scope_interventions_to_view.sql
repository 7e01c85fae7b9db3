-- uses: enriched
SELECT * FROM wellbeing_interventions
WHERE company_id IN (SELECT company_id FROM view WHERE company_id IS NOT NULL)
