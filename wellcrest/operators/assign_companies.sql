-- uses: enriched
SELECT f.respondent_id, f.company_size, f.job_role, p.company_id
FROM flagged f LEFT JOIN pick p ON p.respondent_id = f.respondent_id
