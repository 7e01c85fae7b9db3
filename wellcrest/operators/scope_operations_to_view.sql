-- uses: enriched
SELECT * FROM monthly_operations WHERE company_id IN (SELECT company_id FROM view WHERE company_id IS NOT NULL)
